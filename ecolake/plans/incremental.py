"""Keeping the published academy aggregates up to date from corrected index files.

The clean table is stored with one row per distinct index row: ``copies``, how
often the files have it, and ``repeats``, how often the clean stage repeats each
copy.  A new publication is compared with it; only rows that were added or
removed are matched and applied, and only their academies are summed again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolake.operators.conform import drop_incomplete, tag, union_by_name
from ecolake.operators.joins import matches_per_row
from ecolake.plans.schools import LEVEL_KEYS, SILVER_COLUMNS, conform_index, weighted_headcount, weighted_index_stats
from ecolake.sources import landed
from ecolake.sources.published import rename_published
from ecolake.sources.tables import replace_groups, table_overwrite, table_scan

ROW = [*SILVER_COLUMNS, "school_level"]
CLEAN = "clean_rows"
AGGREGATES = "academy_aggregates"
AGGREGATE_COLUMNS = ["academy", "ips_avg", "ips_min", "ips_max", "n_rows", "total_pupils", "n_school_names"]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return table_scan(spark, path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def index_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Complete index rows of both levels."""
    parts = [tag(drop_incomplete(conform_index(sources[landed.INDEX_TABLE[level]])), school_level=level) for level in landed.LEVELS]
    return union_by_name(*parts)


def with_repeats(rows: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Add ``repeats``: how often the clean stage's join repeats each row."""
    parts = []
    for level in landed.LEVELS:
        enrolment = rename_published(sources[landed.ENROLMENT_TABLE[level]])
        parts.append(matches_per_row(rows.where(F.col("school_level") == level), enrolment, LEVEL_KEYS[level]))
    return union_by_name(*parts).withColumn("repeats", F.greatest("m", F.lit(1))).drop("m")


def apply_publication(spark: SparkSession, folder: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Bring the tables in ``folder`` up to date with the index rows of ``sources``.

    Returns the rows that changed with ``change``, the copies added (above 0)
    or removed.  The first call stores everything.  Enrolment must be the same
    as in earlier calls; after a change there, start a new folder.

    An academy's rows are replaced as a whole.  If a run stops half-way, the
    next one finds the academies left to do by the same comparison, so it ends
    with the same tables; so does applying a publication twice.
    """
    clean, aggregates, steps = (f"{folder.rstrip('/')}/{name}" for name in (CLEAN, AGGREGATES, "steps"))
    old, new = _stored(spark, clean), index_rows(sources)
    if old is None:
        table_overwrite(new.groupBy(*ROW).agg(F.count("*").alias("change")), f"{steps}/changes")
        changes = table_scan(spark, f"{steps}/changes")
        rows = with_repeats(changes.withColumnRenamed("change", "copies"), sources)
    else:
        # Grouped once, to tell both the changes and the rows that the academies then have.
        kept = old.where("copies > 0").select(*ROW, F.lit(0).alias("added"), "copies", "repeats")
        both = new.select(*ROW, F.lit(1).alias("added")).unionByName(kept, allowMissingColumns=True)
        sums = [F.sum("added").alias("copies"), F.coalesce(F.sum("copies"), F.lit(0)).alias("before"), F.max("repeats").alias("repeats")]
        table_overwrite(both.groupBy(*ROW).agg(*sums), f"{steps}/compared")
        compared = table_scan(spark, f"{steps}/compared")
        changes = compared.select(*ROW, (F.col("copies") - F.col("before")).alias("change")).where("change <> 0")
        affected = F.broadcast(changes.select("academy").distinct())
        merged = compared.join(affected, "academy", "left_semi").select(*ROW, "copies", "repeats")
        known, found = merged.where("repeats is not null"), merged.where("repeats is null").drop("repeats")
        rows = known.unionByName(with_repeats(found, sources))
    # Rows without copies stay once, as a folder without rows would not be replaced.
    table_overwrite(rows.select(*ROW, "copies", "repeats"), f"{steps}/rows")
    rows = table_scan(spark, f"{steps}/rows")
    left = rows.where("copies > 0").withColumn("_n", F.col("copies") * F.col("repeats"))
    summed = weighted_index_stats(left).join(weighted_headcount(left), "academy")
    summed = rows.select("academy").distinct().join(summed, "academy", "left").select(*AGGREGATE_COLUMNS)
    table_overwrite(summed, f"{steps}/aggregates")
    # The clean rows last: until they are replaced, a new run finds the same changes.
    replace_groups(table_scan(spark, f"{steps}/aggregates"), aggregates, "academy")
    replace_groups(rows, clean, "academy")
    return changes


def academy_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregates as stored: index statistics and headcounts of each academy that has rows."""
    return table_scan(spark, f"{folder.rstrip('/')}/{AGGREGATES}").where("n_rows is not null").select(*AGGREGATE_COLUMNS)
