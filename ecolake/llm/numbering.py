"""Global row numbers without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecolake.llm.storage import stored


def numbered(df: DataFrame, *order: str, name: str = "row_number") -> DataFrame:
    """Add the place of every row, from 0, in ascending ``order``, nulls first.

    Rows are sorted by range, so each task holds one stretch of them; only one
    count per partition is then gathered and sent to all tasks.  Rows that are
    equal in ``order`` come in any order.  A column called ``name`` is replaced.
    """
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "numbered")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("part").agg(F.count("*").alias("n"))
    counts = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.col("place").bitwiseAND((1 << 33) - 1) + F.col("before")
    others = [F.col(f"row.`{c}`") for c in df.columns if c != name]
    return rows.join(F.broadcast(counts), "part").select(*others, place.alias(name))
