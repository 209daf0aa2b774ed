"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from airlake.session import shared_folder


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage and keeps expensive steps from running twice. The files
    outlive lost executors; remove the ``llm-*`` folders once the results that
    read them have been written.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _tells_apart(docs: DataFrame) -> bool:
    """Whether ``doc_id`` is a whole number that no two rows share."""
    own = F.col("doc_id").try_cast("long")
    return docs.select(own.alias("id")).groupBy("id").count().where("id is null or count > 1").isEmpty()


def by_row(docs: DataFrame, operate: Callable[[DataFrame], DataFrame], ids: Sequence[str] = ("doc_id",)) -> DataFrame:
    """What ``operate`` gives for the ids and texts of ``docs``, with rows that share an id, or have none, told apart.

    Where there are such rows, it gets numbers for ids, and those in the columns ``ids`` of its
    result are turned back into the ids they stand for. Numbers ascend by ``doc_id``, null ids last.
    """
    texts = docs.select("doc_id", "text")
    if _tells_apart(texts):
        return operate(texts.withColumn("doc_id", F.col("doc_id").try_cast("long")))
    rows = numbered(texts, "_row")
    result = operate(rows.select(F.col("_row").alias("doc_id"), "text"))
    columns = result.columns
    for name in ids:
        own = rows.select(F.col("_row").alias(name), F.col("doc_id").alias("_id"))
        result = result.join(own, name).drop(name).withColumnRenamed("_id", name)
    return result.select(columns)


def numbered(docs: DataFrame, number: str) -> DataFrame:
    """Add ``number``: a whole number that no other row has, ascending by ``doc_id``, null ids last.

    It is ``doc_id`` itself where that tells all rows apart. Otherwise the rows are stored with
    their numbers, so that every later read finds the same ones.
    """
    if _tells_apart(docs):
        return docs.withColumn(number, F.col("doc_id").try_cast("long"))
    # Rows with equal ids are dealt over several tasks by chance.
    order = [F.asc_nulls_last("doc_id"), F.asc("_chance")]
    dealt = docs.withColumn("_chance", F.rand(7)).repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(dealt.drop("_chance").withColumn(number, F.monotonically_increasing_id()))


def with_offsets(df: DataFrame, order: list[str], length: str, offset: str) -> DataFrame:
    """Add ``offset``: the sum of ``length`` over all rows before this one in ``order``.

    Rows are dealt by ranges of the order columns, so no task sees more than its
    range; only one total per range is gathered. ``order`` should tell rows apart.
    """
    placed = saved(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    )
    parts = placed.groupBy("_part").agg(F.sum(length).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.join(parts, "_part")
        .withColumn(offset, F.col("_base") + F.coalesce(F.sum(length).over(within), F.lit(0)))
        .drop("_part", "_base")
    )
