"""The school pipeline: landed sources -> raw tables -> clean table -> published tables.

* Raw (bronze): the four sources landed unchanged.
* Clean (silver): each level's index rows joined to its enrolment rows by
  name, department and commune-versus-patronym, conformed to eleven columns,
  incomplete rows dropped, both levels stacked.  The join only repeats index
  rows (an index row with ``m`` partners appears ``max(1, m)`` times); no
  enrolment value is kept.  This is the published behaviour and the gold
  totals depend on it.
* Published (gold): academy aggregates, the banded table, four dimensions and
  the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolake.functions import parse_index
from ecolake.operators.conform import (
    band_column,
    conform_columns,
    deduplicate,
    drop_incomplete,
    filter_areas as keep_areas,
    project_columns,
    tag,
    union_by_name,
)
from ecolake.operators.joins import (
    expand_rows,
    matches_per_row,
    outer_join,
    star_join as join_star,
)
from ecolake.settings import job_folder
from ecolake.sources import landed
from ecolake.sources.published import rename_published
from ecolake.sources.tables import TableStore, clustered_scan, clustered_write as write_clustered
from ecolake.sources.tables import table_overwrite as overwrite, table_preview as preview, table_scan

# The eleven clean columns, in order.
SILVER_COLUMNS = (
    "school_year",
    "academy",
    "dept_code",
    "department",
    "uai",
    "school_name",
    "commune_code",
    "commune_name",
    "sector",
    "headcount",
    "ips",
)
BANDED_COLUMNS = (*SILVER_COLUMNS, "ips_band")

# Join keys (index column, enrolment column, null-equals-empty).
PRIMARY_KEYS = (
    ("school_name", "denomination", False),
    ("department", "department", False),
    ("commune_name", "patronym", True),
)
MIDDLE_KEYS = (
    ("department", "department", False),
    ("commune_name", "patronym", True),
)
LEVEL_KEYS = {"ecole": PRIMARY_KEYS, "college": MIDDLE_KEYS}

# Stored table names.
RAW_TABLES = {name: f"bronze_{name}" for name in landed.SOURCE_TABLES}
SILVER_TABLE = "final_silver"
GOLD_TABLES = (
    "gold_ips_by_academie",
    "gold_effectifs_by_region",
    "gold_enriched_schools",
    "gold_dim_ecole",
    "gold_dim_ips",
    "gold_dim_geo",
    "gold_dim_date",
    "gold_fait_effectifs",
)
DIMENSION_KEYS = {
    "school": ("school_name", "academy", "department", "sector"),
    "index": ("ips", "ips_band"),
    "geo": ("commune_code", "commune_name", "dept_code"),
    "date": ("school_year",),
}
STAR_COLUMNS = (
    "school_year",
    "commune_code",
    "dept_code",
    "commune_name",
    "ips",
    "ips_band",
    "school_name",
    "academy",
    "department",
    "sector",
    "uai",
    "headcount",
)


# --------------------------------------------------------------------------
# Clean stage
# --------------------------------------------------------------------------


def conform_index(df: DataFrame) -> DataFrame:
    """The eleven clean columns of an index source, the index parsed to a number."""
    mapping = {c: (parse_index("ips") if c == "ips" else c) for c in SILVER_COLUMNS}
    return conform_columns(rename_published(df), mapping)


def silver_rows(sources: dict[str, DataFrame], with_level: bool = False) -> DataFrame:
    """The clean table from the four sources (raw or landed), both levels stacked."""
    return expand_rows(weighted_silver(sources, with_level=with_level), "_n")


def weighted_silver(sources: dict[str, DataFrame], with_level: bool = False) -> DataFrame:
    """The clean table as distinct index rows with their multiplicity ``_n``.

    Each complete index row appears once, with ``_n = max(1, m)``, the
    number of times the clean table repeats it.  Sums, counts and means
    over the clean table are weighted sums over these rows; minima, maxima,
    distinct counts and distinct projections need no weight.  The join
    against per-key counts is many-to-one, so nothing here grows with the
    fan-out, however hot a key.
    """
    parts = []
    for level in landed.LEVELS:
        clean = drop_incomplete(conform_index(sources[landed.INDEX_TABLE[level]]))
        enrol = rename_published(sources[landed.ENROLMENT_TABLE[level]])
        rows = matches_per_row(clean, enrol, LEVEL_KEYS[level])
        rows = rows.withColumn("_n", F.greatest(F.col("m"), F.lit(1))).drop("m")
        parts.append(tag(rows, school_level=level) if with_level else rows)
    return union_by_name(*parts)


def level_join(index: DataFrame, enrolment: DataFrame, level: str) -> DataFrame:
    """The full outer join the clean stage starts from, with enrolment columns kept."""
    enrol_cols = ["denomination"] if level == "ecole" else []
    right = rename_published(enrolment).select(
        *enrol_cols, F.col("department").alias("enrol_department"), "patronym"
    )
    keys = [(l, "enrol_department" if r == "department" else r, b) for l, r, b in LEVEL_KEYS[level]]
    return outer_join(rename_published(index).select(*SILVER_COLUMNS), right, keys)


# --------------------------------------------------------------------------
# Published stage
# --------------------------------------------------------------------------


def banded_rows(silver: DataFrame) -> DataFrame:
    """Clean rows with their index band."""
    return band_column(silver, "ips", "ips_band")


def index_stats_by_group(df: DataFrame, keys=("academy",)) -> DataFrame:
    """Mean, lowest and highest index and the count of non-null headcounts."""
    return df.groupBy(*keys).agg(
        F.avg("ips").alias("ips_avg"),
        F.min("ips").alias("ips_min"),
        F.max("ips").alias("ips_max"),
        F.count("headcount").alias("n_rows"),
    )


def headcount_by_group(df: DataFrame, keys=("academy",)) -> DataFrame:
    """Sum of headcounts and exact number of distinct school names.

    Two aggregations instead of a distinct aggregate: per group and name
    (combined map-side, so a name repeated many times collapses early),
    then per group, where each remaining row is one name.
    """
    per_name = df.groupBy(*keys, "school_name").agg(F.sum("headcount").alias("_h"))
    return per_name.groupBy(*keys).agg(
        F.sum("_h").alias("total_pupils"),
        F.count("school_name").alias("n_school_names"),
    )


def weighted_index_stats(df: DataFrame, keys=("academy",)) -> DataFrame:
    """``index_stats_by_group`` over weighted rows (``_n`` copies each)."""
    w = F.col("_n")
    return df.groupBy(*keys).agg(
        (F.sum(F.col("ips") * w) / F.sum(w)).alias("ips_avg"),
        F.min("ips").alias("ips_min"),
        F.max("ips").alias("ips_max"),
        F.sum(F.when(F.col("headcount").isNotNull(), w).otherwise(0)).alias("n_rows"),
    )


def weighted_headcount(df: DataFrame, keys=("academy",)) -> DataFrame:
    """``headcount_by_group`` over weighted rows: names are counted once, headcounts ``_n`` times."""
    per_name = df.groupBy(*keys, "school_name").agg(F.sum(F.col("headcount") * F.col("_n")).alias("_h"))
    return per_name.groupBy(*keys).agg(
        F.sum("_h").alias("total_pupils"),
        F.count("school_name").alias("n_school_names"),
    )


def weighted_line_fit(df: DataFrame, keys, y: str, x: str) -> DataFrame:
    """``line_fit_by_group`` over weighted rows, from weighted moments.

    A constant ``x`` (slope and intercept null) or constant ``y`` (r2 = 1)
    is told from the exact minimum and maximum, not from rounded sums.
    """
    w = F.col("_n").cast("double")
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    ww = F.when(both, w)
    agg = df.groupBy(*keys).agg(
        F.sum(ww).alias("_w"),
        F.sum(ww * xc).alias("_sx"),
        F.sum(ww * yc).alias("_sy"),
        F.sum(ww * xc * xc).alias("_sxx"),
        F.sum(ww * xc * yc).alias("_sxy"),
        F.sum(ww * yc * yc).alias("_syy"),
        F.min(F.when(both, xc)).alias("_x0"),
        F.max(F.when(both, xc)).alias("_x1"),
        F.min(F.when(both, yc)).alias("_y0"),
        F.max(F.when(both, yc)).alias("_y1"),
    )
    n, sx, sy = F.col("_w"), F.col("_sx"), F.col("_sy")
    mx, my = sx / n, sy / n
    vx = F.col("_sxx") / n - mx * mx
    vy = F.col("_syy") / n - my * my
    cxy = F.col("_sxy") / n - mx * my
    x_const = F.col("_x0") == F.col("_x1")
    y_const = F.col("_y0") == F.col("_y1")
    slope = F.when(~x_const, cxy / vx)
    return agg.select(
        *keys,
        F.coalesce(n, F.lit(0)).cast("long").alias("n_rows"),
        slope.alias("slope"),
        F.when(~x_const, my - slope * mx).alias("intercept"),
        F.when(x_const, None).when(y_const, F.lit(1.0)).otherwise(cxy * cxy / (vx * vy)).alias("r2"),
    )


def dimension(banded: DataFrame, which: str) -> DataFrame:
    """A dimension: the distinct projection of its key columns."""
    return banded.select(*DIMENSION_KEYS[which]).distinct()


def fact_rows(banded: DataFrame) -> DataFrame:
    """Headcount fact: one row per banded row, six columns."""
    return project_columns(banded, ["headcount", "academy", "department", "school_name", "ips", "ips_band"])


def fact_summed(banded: DataFrame) -> DataFrame:
    """Fact at the grain of all four dimensions' keys, so each dimension joins 1:1."""
    keys = [
        "school_year",
        *DIMENSION_KEYS["school"],
        *DIMENSION_KEYS["index"],
        *DIMENSION_KEYS["geo"],
    ]
    return banded.groupBy(*keys).agg(
        F.sum("headcount").alias("total_headcount"), F.count(F.lit(1)).alias("n_rows")
    )


def star_rows(banded: DataFrame) -> DataFrame:
    """Banded rows joined to the school, index, geography and date dimensions."""
    dims = [(dimension(banded, w), DIMENSION_KEYS[w]) for w in ("school", "index", "geo", "date")]
    return join_star(banded, dims).select(*STAR_COLUMNS)


def line_fit_by_group(df: DataFrame, keys, y: str, x: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group, with r2.

    Spark's ``regr_*`` aggregates are null when ``x`` is constant (and r2 is 1
    when only ``y`` is), and they combine partially before the shuffle.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    return df.groupBy(*keys).agg(
        F.regr_count(yc, xc).alias("n_rows"),
        F.regr_slope(yc, xc).alias("slope"),
        F.regr_intercept(yc, xc).alias("intercept"),
        F.regr_r2(yc, xc).alias("r2"),
    )


# --------------------------------------------------------------------------
# Layer jobs over a table store
# --------------------------------------------------------------------------


def land_raw(store: TableStore, sources: dict[str, DataFrame]) -> DataFrame:
    """Write each source unchanged as its raw table; report rows and columns."""
    store.write_all({RAW_TABLES[name]: df for name, df in sources.items()})
    parts = []
    for name in sources:
        raw = store.read(RAW_TABLES[name])
        parts.append(
            raw.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(RAW_TABLES[name]).alias("table_name"),
                "n_rows",
                F.lit(len(raw.columns)).cast("int").alias("n_columns"),
            )
        )
    return union_by_name(*parts)


def conform_raw(store: TableStore) -> DataFrame:
    """Read the raw tables, write the clean table, return what was written."""
    raw = {name: store.read(RAW_TABLES[name]) for name in landed.SOURCE_TABLES}
    store.write(silver_rows(raw), SILVER_TABLE)
    return store.read(SILVER_TABLE)


def publish(store: TableStore) -> DataFrame:
    """Read the clean table, write the eight published tables, return the banded rows."""
    silver = store.read(SILVER_TABLE)
    store.write_all(
        {
            "gold_ips_by_academie": index_stats_by_group(silver),
            "gold_effectifs_by_region": headcount_by_group(silver),
            "gold_enriched_schools": banded_rows(silver),
        }
    )
    banded = store.read("gold_enriched_schools")
    store.write_all(
        {
            "gold_dim_ecole": dimension(banded, "school"),
            "gold_dim_ips": dimension(banded, "index"),
            "gold_dim_geo": dimension(banded, "geo"),
            "gold_dim_date": dimension(banded, "date"),
            "gold_fait_effectifs": fact_rows(banded),
        }
    )
    return banded


def refresh(store: TableStore, sources: dict[str, DataFrame]) -> DataFrame:
    """Raw, clean and published stages in order; each reads what the one before wrote.

    Every stage replaces its tables in full, so a run stopped anywhere and
    started again (or run twice) ends with the same tables.
    """
    land_raw(store, sources)
    conform_raw(store)
    publish(store)
    return store.read("gold_ips_by_academie")


def _store(spark: SparkSession, job: str, root: str) -> TableStore:
    return TableStore(spark, job_folder(spark, job, root), namespace="iceberg")


# --------------------------------------------------------------------------
# Queries over a folder of landed tables
# --------------------------------------------------------------------------


def _silver(spark: SparkSession, root: str, with_level: bool = False) -> DataFrame:
    return silver_rows(landed.load_sources(spark, root), with_level=with_level)


def _weighted(spark: SparkSession, root: str, with_level: bool = False) -> DataFrame:
    return weighted_silver(landed.load_sources(spark, root), with_level=with_level)


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the four sources as raw tables and report what was landed."""
    return land_raw(_store(spark, "bronze_ingest", root), landed.load_sources(spark, root))


def silver_conform(spark: SparkSession, root: str) -> DataFrame:
    """Land the sources, then build and store the clean table; return its rows."""
    store = _store(spark, "silver_conform", root)
    land_raw(store, landed.load_sources(spark, root))
    return conform_raw(store)


def gold_publish(spark: SparkSession, root: str) -> DataFrame:
    """Land, clean and publish; return the banded rows as stored."""
    store = _store(spark, "gold_publish", root)
    land_raw(store, landed.load_sources(spark, root))
    conform_raw(store)
    return publish(store)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """All three stages in order; return the academy index statistics as stored."""
    return refresh(_store(spark, "full_refresh", root), landed.load_sources(spark, root))


def primary_school_join(spark: SparkSession, root: str) -> DataFrame:
    """Primary-school index rows full-outer-joined to enrolment rows."""
    return level_join(landed.load(spark, root, "ips_ecole"), landed.load(spark, root, "effectifs_ecole"), "ecole")


def middle_school_join(spark: SparkSession, root: str) -> DataFrame:
    """Middle-school index rows full-outer-joined to enrolment rows (no name key)."""
    return level_join(
        landed.load(spark, root, "ips_college"), landed.load(spark, root, "effectifs_college"), "college"
    )


def ips_stats_by_academy(spark: SparkSession, root: str) -> DataFrame:
    """Per academy: mean, lowest and highest index and row count of the clean table."""
    return weighted_index_stats(_weighted(spark, root))


def headcount_by_academy(spark: SparkSession, root: str) -> DataFrame:
    """Per academy: total headcount and distinct school names of the clean table."""
    return weighted_headcount(_weighted(spark, root))


def dim_school(spark: SparkSession, root: str) -> DataFrame:
    """School dimension: distinct name, academy, department and sector."""
    return dimension(banded_rows(_weighted(spark, root)), "school")


def dim_index(spark: SparkSession, root: str) -> DataFrame:
    """Index dimension: each distinct index value with its band."""
    return dimension(banded_rows(_weighted(spark, root)), "index")


def dim_geo(spark: SparkSession, root: str) -> DataFrame:
    """Geography dimension: distinct commune code, commune name and county code."""
    return dimension(banded_rows(_weighted(spark, root)), "geo")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: the distinct school-year labels."""
    return dimension(banded_rows(_weighted(spark, root)), "date")


def fact_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Headcount fact: six columns, one row per banded clean row."""
    sources = landed.load_sources(spark, root)
    weighted = banded_rows(weighted_silver(sources))
    return expand_rows(weighted.select(*fact_rows(weighted).columns, "_n"), "_n")


def fact_aggregated(spark: SparkSession, root: str) -> DataFrame:
    """Headcount summed at the grain of all four dimensions' keys."""
    keys = ["school_year", *DIMENSION_KEYS["school"], *DIMENSION_KEYS["index"], *DIMENSION_KEYS["geo"]]
    return banded_rows(_weighted(spark, root)).groupBy(*keys).agg(
        F.sum(F.col("headcount") * F.col("_n")).alias("total_headcount"), F.sum("_n").alias("n_rows")
    )


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Banded rows joined to the four dimensions built from them.

    The joins run on each index row once (with its repetition count), and
    the rows are repeated only after them.  Those weighted banded rows feed
    the fact side and all four dimensions, so they are written once as a
    table in the job folder and read back (column-pruned) instead of being
    recomputed five times.
    """
    sources = landed.load_sources(spark, root)
    store = _store(spark, "star_join", root)
    store.write(banded_rows(weighted_silver(sources)), "banded_weighted")
    banded = store.read("banded_weighted")
    dims = [(dimension(banded, w), DIMENSION_KEYS[w]) for w in ("school", "index", "geo", "date")]
    joined = join_star(banded, dims).select(*STAR_COLUMNS, "_n")
    return expand_rows(joined, "_n")


def headcount_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Total headcount per academy, department and school level."""
    return (
        _weighted(spark, root, with_level=True)
        .groupBy("academy", "department", "school_level")
        .agg(F.sum(F.col("headcount") * F.col("_n")).alias("total_headcount"), F.sum("_n").alias("n_rows"))
    )


# Counties kept and sector dropped by ``filter_areas``.
FOCUS_DEPARTMENTS = ("59", "2A", "974")
EXCLUDED_SECTORS = ("privé sous contrat",)


def filter_areas(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of the focus counties, private schools left out.

    The filter runs on each index row once, before the rows are repeated.
    """
    sources = landed.load_sources(spark, root)
    kept = keep_areas(weighted_silver(sources), "dept_code", FOCUS_DEPARTMENTS, "sector", EXCLUDED_SECTORS)
    return expand_rows(kept, "_n")


def deduplicate_silver(spark: SparkSession, root: str) -> DataFrame:
    """The clean table with exact duplicate rows removed (repetition does not matter here)."""
    return deduplicate(_weighted(spark, root).drop("_n"))


def ips_stats_by_academy_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Academy index statistics over distinct clean rows."""
    return index_stats_by_group(deduplicate(_weighted(spark, root).drop("_n")))


def headcount_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per academy: least-squares line of headcount against index."""
    return weighted_line_fit(_weighted(spark, root), ["academy"], "headcount", "ips")


def clustered_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean table partitioned by academy, sorted by school and year; read it back."""
    path = f"{job_folder(spark, 'clustered_write', root)}/final_silver_by_academy"
    silver = _silver(spark, root)
    write_clustered(silver, path, ["academy"], ["uai", "school_year"])
    return clustered_scan(spark, path, silver.schema, ["academy"]).select(*SILVER_COLUMNS)


def table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write the middle-school index, replace it with the primary one, read back."""
    path = f"{job_folder(spark, 'table_overwrite', root)}/replaced_table"
    overwrite(landed.load(spark, root, "ips_college"), path)
    overwrite(landed.load(spark, root, "ips_ecole"), path)
    return table_scan(spark, path)


PREVIEW_ROWS = 20


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """First 20 primary-school index rows by uai, school year, then every column."""
    return preview(landed.load(spark, root, "ips_ecole"), PREVIEW_ROWS, ["uai", "school_year"])


# --------------------------------------------------------------------------
# SQL stating each result (DuckDB dialect) over the landed tables, used by the tests.
# --------------------------------------------------------------------------

# Index text to number: trim white space, decimal comma to point, keep only
# plain numbers.
PARSE_IPS_SQL = (
    "CASE WHEN regexp_matches(replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ',', '.'), "
    "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN CAST(replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DOUBLE) END"
)

_CLEAN_COLS_SQL = (
    "i.school_year, i.academy, i.dept_code, i.department, i.uai, i.school_name, "
    "i.commune_code, i.commune_name, i.sector, i.headcount, {ips} AS ips"
).format(ips=PARSE_IPS_SQL.format(c="i.ips"))

_COMPLETE_SQL = (
    "school_year IS NOT NULL AND academy IS NOT NULL AND dept_code IS NOT NULL "
    "AND department IS NOT NULL AND uai IS NOT NULL AND school_name IS NOT NULL "
    "AND commune_code IS NOT NULL AND commune_name IS NOT NULL AND sector IS NOT NULL "
    "AND headcount IS NOT NULL AND ips IS NOT NULL AND NOT isnan(ips)"
)

# Common table expressions defining ``silver`` (the clean rows, with level)
# and ``banded``; a query appends its SELECT.
SILVER_CTES_SQL = f"""
primary_joined AS (
  SELECT 'ecole' AS school_level, {_CLEAN_COLS_SQL}
  FROM ips_ecole i LEFT JOIN effectifs_ecole e
    ON i.school_name = e.denomination AND i.department = e.department
   AND coalesce(i.commune_name, '') = coalesce(e.patronym, '')
),
middle_joined AS (
  SELECT 'college' AS school_level, {_CLEAN_COLS_SQL}
  FROM ips_college i LEFT JOIN effectifs_college e
    ON i.department = e.department
   AND coalesce(i.commune_name, '') = coalesce(e.patronym, '')
),
silver_level AS (
  SELECT * FROM primary_joined WHERE {_COMPLETE_SQL}
  UNION ALL
  SELECT * FROM middle_joined WHERE {_COMPLETE_SQL}
),
silver AS (
  SELECT school_year, academy, dept_code, department, uai, school_name, commune_code,
         commune_name, sector, headcount, ips
  FROM silver_level
),
banded AS (
  SELECT *, CASE WHEN ips < 80 THEN 'Faible' WHEN ips < 120 THEN 'Moyen' ELSE 'Élevé' END AS ips_band
  FROM silver
)
"""

SILVER_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM silver"
BANDED_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM banded"

PRIMARY_JOIN_SQL = """
SELECT i.school_year, i.academy, i.dept_code, i.department, i.uai, i.school_name,
       i.commune_code, i.commune_name, i.sector, i.headcount, i.ips,
       e.denomination, e.department AS enrol_department, e.patronym
FROM ips_ecole i FULL OUTER JOIN effectifs_ecole e
  ON i.school_name = e.denomination AND i.department = e.department
 AND coalesce(i.commune_name, '') = coalesce(e.patronym, '')
"""

MIDDLE_JOIN_SQL = """
SELECT i.school_year, i.academy, i.dept_code, i.department, i.uai, i.school_name,
       i.commune_code, i.commune_name, i.sector, i.headcount, i.ips,
       e.department AS enrol_department, e.patronym
FROM ips_college i FULL OUTER JOIN effectifs_college e
  ON i.department = e.department
 AND coalesce(i.commune_name, '') = coalesce(e.patronym, '')
"""

IPS_STATS_BY_ACADEMY_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT academy, avg(ips) AS ips_avg, min(ips) AS ips_min, max(ips) AS ips_max,
       count(headcount) AS n_rows
FROM silver GROUP BY academy"""

HEADCOUNT_BY_ACADEMY_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT academy, CAST(sum(headcount) AS BIGINT) AS total_pupils,
       count(DISTINCT school_name) AS n_school_names
FROM silver GROUP BY academy"""

DIM_SCHOOL_SQL = f"WITH {SILVER_CTES_SQL} SELECT DISTINCT school_name, academy, department, sector FROM banded"
DIM_INDEX_SQL = f"WITH {SILVER_CTES_SQL} SELECT DISTINCT ips, ips_band FROM banded"
DIM_GEO_SQL = f"WITH {SILVER_CTES_SQL} SELECT DISTINCT commune_code, commune_name, dept_code FROM banded"
DIM_DATE_SQL = f"WITH {SILVER_CTES_SQL} SELECT DISTINCT school_year FROM banded"

FACT_HEADCOUNT_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT headcount, academy, department, school_name, ips, ips_band FROM banded"""

FACT_AGGREGATED_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT school_year, school_name, academy, department, sector, ips, ips_band,
       commune_code, commune_name, dept_code,
       CAST(sum(headcount) AS BIGINT) AS total_headcount, count(*) AS n_rows
FROM banded
GROUP BY school_year, school_name, academy, department, sector, ips, ips_band,
         commune_code, commune_name, dept_code"""

STAR_JOIN_SQL = f"""WITH {SILVER_CTES_SQL},
d_school AS (SELECT DISTINCT school_name, academy, department, sector FROM banded),
d_index AS (SELECT DISTINCT ips, ips_band FROM banded),
d_geo AS (SELECT DISTINCT commune_code, commune_name, dept_code FROM banded),
d_date AS (SELECT DISTINCT school_year FROM banded)
SELECT b.school_year, b.commune_code, b.dept_code, b.commune_name, b.ips, b.ips_band,
       b.school_name, b.academy, b.department, b.sector, b.uai, b.headcount
FROM banded b
JOIN d_school s ON b.school_name = s.school_name AND b.academy = s.academy
 AND b.department = s.department AND b.sector = s.sector
JOIN d_index x ON b.ips = x.ips AND b.ips_band = x.ips_band
JOIN d_geo g ON b.commune_code = g.commune_code AND b.commune_name = g.commune_name
 AND b.dept_code = g.dept_code
JOIN d_date d ON b.school_year = d.school_year"""

GOLD_BANDED_SQL = BANDED_SQL

HEADCOUNT_BY_LEVEL_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT academy, department, school_level, CAST(sum(headcount) AS BIGINT) AS total_headcount,
       count(*) AS n_rows
FROM silver_level GROUP BY academy, department, school_level"""

FILTER_AREAS_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT * FROM silver
WHERE dept_code IN ('59', '2A', '974') AND sector NOT IN ('privé sous contrat')"""

DEDUPLICATE_SILVER_SQL = f"WITH {SILVER_CTES_SQL} SELECT DISTINCT * FROM silver"

IPS_STATS_BY_ACADEMY_DEDUP_SQL = f"""WITH {SILVER_CTES_SQL},
d AS (SELECT DISTINCT * FROM silver)
SELECT academy, avg(ips) AS ips_avg, min(ips) AS ips_min, max(ips) AS ips_max,
       count(*) AS n_rows
FROM d GROUP BY academy"""

HEADCOUNT_TREND_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT academy, regr_count(CAST(headcount AS DOUBLE), ips) AS n_rows,
       regr_slope(CAST(headcount AS DOUBLE), ips) AS slope,
       regr_intercept(CAST(headcount AS DOUBLE), ips) AS intercept,
       regr_r2(CAST(headcount AS DOUBLE), ips) AS r2
FROM silver GROUP BY academy"""

TABLE_OVERWRITE_SQL = "SELECT * FROM ips_ecole"

TABLE_PREVIEW_SQL = """
SELECT * FROM ips_ecole
ORDER BY uai NULLS FIRST, school_year NULLS FIRST, academy NULLS FIRST, dept_code NULLS FIRST,
         department NULLS FIRST, school_name NULLS FIRST, commune_code NULLS FIRST,
         commune_name NULLS FIRST, sector NULLS FIRST, headcount NULLS FIRST, ips NULLS FIRST
LIMIT 20"""

FULL_REFRESH_SQL = IPS_STATS_BY_ACADEMY_SQL

BRONZE_INGEST_SQL = """
SELECT 'bronze_ips_ecole' AS table_name, count(*) AS n_rows, 11 AS n_columns FROM ips_ecole
UNION ALL SELECT 'bronze_effectifs_ecole', count(*), 20 FROM effectifs_ecole
UNION ALL SELECT 'bronze_ips_college', count(*), 11 FROM ips_college
UNION ALL SELECT 'bronze_effectifs_college', count(*), 16 FROM effectifs_college"""
