"""Stored tables: create-or-replace, read back, preview, clustered layout.

Tables are Parquet folders under a warehouse root (any Hadoop file system:
HDFS, object store, local disk).  ``TableStore`` addresses them by path, which
works across sessions without a metastore; ``CatalogStore`` also enters them
in the session's catalog, to be read by name.  Each write replaces the table's rows
and schema in full; a rerun of a job therefore ends with the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class TableStore:
    """A folder of named tables, e.g. ``TableStore(spark, "hdfs:///lake", "iceberg")``."""

    spark: SparkSession
    root: str
    namespace: str = "lake"

    def location(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        fmt: str = "parquet",
    ) -> str:
        return table_overwrite(df, self.location(name), partition_by=partition_by, fmt=fmt)

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        return table_scan(self.spark, self.location(name), fmt=fmt)

    def register_views(self, names: Sequence[str]) -> None:
        """Expose stored tables as session views, for ``spark.sql`` by name."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def write_all(self, tables: Mapping[str, DataFrame], parallel: int = 4) -> None:
        """Write independent tables as concurrent Spark jobs.

        Small tables then share the cluster instead of each leaving most of
        it idle; a failure in any write is raised after all have finished.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            futures = [pool.submit(self.write, df, name) for name, df in tables.items()]
        for f in futures:
            f.result()


@dataclass(frozen=True)
class CatalogStore(TableStore):
    """A ``TableStore`` whose tables are read by name: ``namespace.table``.

    ``namespace`` is a database of the session's catalog, created if missing.
    The files lie under ``root`` as in a ``TableStore``, so dropping a table
    from the catalog leaves them.
    """

    def full_name(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        fmt: str = "parquet",
    ) -> str:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")
        writer = df.write.format(fmt).mode("overwrite").option("path", self.location(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.full_name(name))
        return self.location(name)

    def write_bucketed(self, df: DataFrame, name: str, keys: Sequence[str], buckets: int | None = None, fmt: str = "parquet") -> str:
        """Store a table in buckets by a hash of ``keys``, each one file sorted by them.

        Tables with the same keys and number of ``buckets`` (default: the
        session's shuffle partitions) are joined and aggregated by these keys
        without a shuffle.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")
        n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(n, *keys).write.format(fmt).mode("overwrite").option("path", self.location(name))
        writer.bucketBy(n, *keys).sortBy(*keys).saveAsTable(self.full_name(name))
        return self.location(name)

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        return self.spark.table(self.full_name(name))


def table_overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet"
) -> str:
    """Create or fully replace the table at ``path`` (rows and schema)."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of the table at ``path``."""
    return spark.read.format(fmt).load(path)


def table_preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """A repeatable first-``n`` rows.

    Rows are ordered by ``order_by`` and then by every other column, ascending
    with nulls first, so the choice does not depend on the physical layout.
    Spark plans ``orderBy + limit`` as a top-k: each task keeps ``n`` rows and
    only those reach the final merge.
    """
    rest = [c for c in df.columns if c not in order_by]
    keys = [F.col(c).asc_nulls_first() for c in [*order_by, *rest]]
    return df.orderBy(*keys).limit(n)


# Rows that a task sorts or groups, about; bounds its memory however large a table grows.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int | None:
    """How many tasks to deal the rows of ``df`` to, which are counted.

    None where the session's shuffle partitions are enough.
    """
    tasks = df.count() // ROWS_PER_TASK + 1
    return tasks if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _ranges(df: DataFrame, tasks: int | None, *keys: Column | str) -> DataFrame:
    return df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)


# Folder names cannot hold every value, so they are hashed.
FOLDER = "folder"


def replace_groups(df: DataFrame, path: str, key: str, tasks: int | None = None) -> None:
    """Store ``df`` in one folder per value of ``key``; folders of other values stay as they are.

    ``tasks`` (by default as many as the rows need, which are counted) write
    about equal shares, so a folder that holds most rows is spread over most of
    them.  ``df`` is computed again to find the shares; store it first if it is
    costly.
    """
    laid_out = _ranges(df, tasks or tasks_for(df), F.col(key), F.xxhash64(*df.columns))
    # Added last, so that the exchange need not carry it.
    rows = laid_out.withColumn(FOLDER, F.sha1(F.col(key).cast("string").cast("binary")))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER).parquet(path)


def clustered_write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    fmt: str = "parquet",
) -> str:
    """Store ``df`` partitioned into folders by ``partition_by``, sorted by ``sort_by``.

    Rows are range-partitioned on the folder and sort keys together, so one
    large folder value is spread over several writer tasks instead of one,
    and every written file is sorted by ``sort_by`` (min/max statistics then
    let readers skip files).  A number that differs in every row comes last in
    the ranges, so even rows of equal keys go to several writers.  The number of
    writers grows with the rows, which are counted first, so none sorts many.

    A folder name cannot tell a blank value from a missing one; the files
    therefore keep a copy of each folder column, which ``clustered_scan`` reads.
    """
    keys = [*partition_by, *sort_by]
    copies = {f"{c}{_COPY}": F.col(f"`{c}`") for c in partition_by}
    rows = df.withColumns({**copies, "_row": F.monotonically_increasing_id()})
    laid_out = _ranges(rows, tasks_for(df), *keys, "_row").sortWithinPartitions(*keys).drop("_row")
    return table_overwrite(laid_out, path, partition_by=partition_by, fmt=fmt)


_COPY = "_in_file"


def clustered_scan(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str], fmt: str = "parquet", **only: str) -> DataFrame:
    """The rows of a table that ``clustered_write`` stored, in the columns of ``schema``.

    ``only`` names folder columns and the value to read, such as
    ``academy="LYON"``; other folders are not opened.
    """
    copies = [StructField(f"{c}{_COPY}", schema[c].dataType) for c in partition_by]
    # Declared, so that folder values such as 01 stay text.
    rows = spark.read.format(fmt).schema(StructType([*schema.fields, *copies])).load(path)
    for name, value in only.items():
        # Blank values share the folder of missing ones.
        rows = rows.where(F.col(name) == value if value else F.col(name).isNull() & (F.col(f"{name}{_COPY}") == value))
    return rows.select(*[F.col(f"`{c}{_COPY}`").alias(c) if c in partition_by else F.col(f"`{c}`") for c in schema.names])


# Rows looked at to place the bounds of a layout; they decide which file holds
# a row, never whether it is kept.
LAYOUT_SAMPLE = 10_000


def _bounds(df: DataFrame, columns: Sequence[str], parts: int) -> dict[str, list]:
    """For each column, values that cut its rows into about equal ``parts``."""
    kept = df.select(*[F.col(f"`{c}`") for c in columns])
    sample = kept.orderBy(F.xxhash64(F.monotonically_increasing_id())).limit(LAYOUT_SAMPLE).collect()
    found = {}
    for i, name in enumerate(columns):
        values = sorted(row[i] for row in sample if row[i] is not None)
        # A frequent value is several bounds at once, so places stay shares of the rows.
        found[name] = [values[len(values) * part // parts] for part in range(1, parts)] if values else []
    return found


def _place(value: Column, bounds: list) -> Column:
    """How many of ``bounds`` lie at or below ``value``; 0 for null."""
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: value >= b)) if bounds else F.lit(0)


def interleaved_write(df: DataFrame, path: str, columns: Sequence[str], files: int, bits: int = 5, fmt: str = "parquet") -> str:
    """Store ``df`` so that a filter on any of ``columns`` skips most files.

    Sorting by two columns in turn helps filters on the first alone.  Here each
    column is cut into ``2 ** bits`` ranges of about equal size, and rows are
    laid out by the bits of their range numbers in turn (a Z-order curve): each
    of ``files`` files then covers a small range of every column, which the
    Parquet statistics show to readers.  Rows of equal columns may go to several
    files.  Nulls come first.

    ``df`` is computed for the bounds and again for the files; store it first
    if it is costly.
    """
    places = [_place(F.col(f"`{name}`"), bounds) for name, bounds in _bounds(df, columns, 1 << bits).items()]
    curve = F.lit(0).cast("long")
    for bit in range(bits):
        for i, place in enumerate(places):
            own = F.shiftright(place, bit).bitwiseAND(F.lit(1)).cast("long")
            curve = curve.bitwiseOR(F.shiftleft(own, bit * len(places) + i))
    rows = df.withColumns({"_curve": curve, "_row": F.monotonically_increasing_id()})
    laid_out = rows.repartitionByRange(files, "_curve", "_row").sortWithinPartitions("_curve", *[F.col(f"`{c}`") for c in columns])
    return table_overwrite(laid_out.drop("_curve", "_row"), path, fmt=fmt)


def file_ranges(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per file of a table as read: ``file``, ``n_rows`` and each column's ``_low`` and ``_high``.

    A filter on a value must read the files whose range holds it, so this shows
    how well a layout suits a filter.
    """
    ends = [f(F.col(f"`{c}`")).alias(f"{c}_{name}") for c in columns for f, name in ((F.min, "low"), (F.max, "high"))]
    return stored.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("n_rows"), *ends)
