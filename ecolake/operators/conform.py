"""Projection, cleaning, stacking and filtering of relations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecolake.functions import index_band


def alias_relation(df: DataFrame, name: str) -> DataFrame:
    """Qualify a relation so its columns can be addressed as ``name.col``."""
    return df.alias(name)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name, whatever the schema (dots and spaces included)."""
    return df.toDF(*[prefix + c for c in df.columns])


def conform_columns(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select and rename to a shared schema: ``{target name: source column or expression}``."""
    return df.select(
        *[(F.col(f"`{src}`") if isinstance(src, str) else src).alias(dst) for dst, src in mapping.items()]
    )


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or, in floating columns, NaN) in any listed column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack relations by column name, keeping duplicates; a missing column is an error."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def band_column(df: DataFrame, source: str, out: str) -> DataFrame:
    """Append the index band of ``source`` as ``out``."""
    return df.withColumn(out, index_band(source))


def filter_areas(
    df: DataFrame,
    column: str,
    include: Sequence[str] = (),
    exclude_column: str | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose ``column`` is listed (all rows if the list is empty) and
    drop rows whose ``exclude_column`` is in ``exclude``.  Comparison is exact.

    The ``isin`` predicates reach the Parquet scan as pushed filters.
    """
    out = df
    if include:
        out = out.where(F.col(column).isin(list(include)))
    if exclude_column and exclude:
        out = out.where(~F.col(exclude_column).isin(list(exclude)) | F.col(exclude_column).isNull())
    return out


def deduplicate(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove exact duplicate rows (all columns, or ``subset``), nulls equal to nulls.

    Planned as a hash aggregate with a map-side partial step, so a heavily
    repeated row collapses before it is shuffled.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def tag(df: DataFrame, **values: str) -> DataFrame:
    """Prepend literal columns, e.g. ``tag(df, school_level="ecole")``."""
    return df.select(*[F.lit(v).alias(k) for k, v in values.items()], *df.columns)
