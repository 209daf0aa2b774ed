"""Column expressions on sorted spans within one row."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def covered_length(spans: Column) -> Column:
    """Positions covered by an array of ``struct<start, end>``, each counted once."""

    def extend(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))
        return F.struct((done["n"] + new).alias("n"), F.greatest(done["end"], span["end"]).alias("end"))

    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), nothing, extend, lambda done: done["n"]).cast("long")
