"""Work out costly columns a single time per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """``df`` with more columns, each worked out once per row however often later steps use it.

    Spark copies the expression of a projected column into the filters and projections that read
    it, so a parse would run again in each. What a generator puts out is plain data to them.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
