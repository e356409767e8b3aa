"""Social-index reports over both levels' index tables.

``index_rows`` stacks the two index tables with their level, parses the
published index and drops unusable values.  ``school_year_index`` resolves
re-publications to one value per school, level and school year; most reports
start from it.  Aggregations are written so that Spark combines them
partially before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecolake.functions import BAND_HIGH, BAND_LABELS, BAND_LOW, BAND_MEDIUM, index_band, parse_index, year_start
from ecolake.functions.columns import trim_space
from ecolake.operators.conform import deduplicate, tag, union_by_name
from ecolake.operators.ranking import percent_rank_by_value
from ecolake.plans.schools import PARSE_IPS_SQL
from ecolake.settings import job_folder
from ecolake.sources import landed
from ecolake.sources.tables import interleaved_write, table_overwrite, table_scan

INDEX_ROW_COLUMNS = (
    "school_level",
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
KEY = ("school_level", "uai", "school_year")


def raw_index_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both index tables stacked with ``school_level``, the index still text."""
    return union_by_name(
        *[tag(landed.load(spark, root, landed.INDEX_TABLE[lv]), school_level=lv) for lv in landed.LEVELS]
    )


def parsed_index_rows(raw: DataFrame) -> DataFrame:
    """Index parsed to a number; rows whose index is unusable (null, NaN) dropped."""
    parsed = raw.withColumn("ips", parse_index("ips"))
    return parsed.where(F.col("ips").isNotNull() & ~F.isnan("ips")).select(*INDEX_ROW_COLUMNS)


def distinct_values(rows: DataFrame) -> DataFrame:
    """One row per (level, uai, year, ips value), with the smallest academy,
    county code and sector and the largest headcount of those rows.

    Exact repeats need no separate de-duplication here: min and max ignore
    them, and the map-side partial aggregate collapses them before the shuffle.
    """
    return rows.groupBy(*KEY, "ips").agg(
        F.min("academy").alias("academy"),
        F.min("dept_code").alias("dept_code"),
        F.min("sector").alias("sector"),
        F.max("headcount").alias("headcount"),
    )


def school_year_index_of(rows: DataFrame) -> DataFrame:
    """One index per school, level and year: the mean of its distinct values."""
    return (
        distinct_values(rows)
        .groupBy(*KEY)
        .agg(
            F.min("academy").alias("academy"),
            F.min("dept_code").alias("dept_code"),
            F.min("sector").alias("sector"),
            # Added up in a fixed order: the mean is the same wherever rows lie.
            (F.aggregate(F.array_sort(F.collect_list("ips")), F.lit(0.0), lambda a, b: a + b) / F.count("ips")).alias("ips"),
            F.max("headcount").alias("headcount"),
            F.count(F.lit(1)).alias("n_values"),
        )
        .select(*KEY, "academy", "dept_code", "sector", "ips", "headcount", "n_values")
    )


def syi(spark: SparkSession, root: str) -> DataFrame:
    return school_year_index_of(parsed_index_rows(raw_index_rows(spark, root)))


def banded(df: DataFrame) -> DataFrame:
    return df.withColumn("ips_band", index_band("ips"))


# --------------------------------------------------------------------------
# Queries
# --------------------------------------------------------------------------


def index_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean index rows of both levels, exact repeats kept once."""
    return deduplicate(parsed_index_rows(raw_index_rows(spark, root)))


def school_year_index(spark: SparkSession, root: str) -> DataFrame:
    """One index value per school, level and school year."""
    return syi(spark, root)


TOP_N = 5


def top_ips_schools_by_department(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-index schools per county, year and level.

    ``row_number() <= 5`` is planned with a window group limit: each task
    keeps its own top rows per group before the shuffle, so a large county
    never moves more than a handful of rows per task.
    """
    groups = ("dept_code", "school_year", "school_level")
    w = Window.partitionBy(*groups).orderBy(F.col("ips").desc(), F.col("uai").asc())
    return (
        syi(spark, root)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_N)
        .select(*groups, F.col("rank").cast("int").alias("rank"), "uai", "ips")
    )


def ips_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each school's percentile rank by index within academy, year and level."""
    # Stored once, as both the counts and the rows are read from it.
    path = table_overwrite(syi(spark, root), f"{job_folder(spark, 'ips_percent_rank', root)}/school_year_index")
    ranked = percent_rank_by_value(table_scan(spark, path), ["academy", "school_year", "school_level"], "ips")
    return ranked.select("school_level", "uai", "school_year", "academy", "ips", "pct_rank")


# Target fractions of the approximate quantiles and the sketch accuracy: a
# rank error of at most 1/10000 of the group, well inside 1%.
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10000


def ips_quantiles_by_academy(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles and quartiles of the index per academy and level.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory per
    group is bounded whatever its size.
    """
    q = F.percentile_approx("ips", list(QUANTILES), QUANTILE_ACCURACY)
    out = syi(spark, root).groupBy("academy", "school_level").agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q")
    )
    names = ["q10", "q25", "q50", "q75", "q90"]
    return out.select(
        "academy", "school_level", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_schools_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct schools per county over both index tables (HyperLogLog++)."""
    rows = raw_index_rows(spark, root)
    return rows.groupBy("dept_code").agg(
        F.approx_count_distinct("uai", rsd=0.01).cast("double").alias("approx_schools")
    )


def ips_stats_by_academy_year(spark: SparkSession, root: str) -> DataFrame:
    """Schools, plain and headcount-weighted mean, lowest and highest index."""
    weighted = F.try_divide(
        F.sum(F.col("ips") * F.col("headcount")), F.sum("headcount").cast("double")
    )
    return syi(spark, root).groupBy("academy", "school_year", "school_level").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.avg("ips").alias("ips_avg"),
        F.min("ips").alias("ips_min"),
        F.max("ips").alias("ips_max"),
        weighted.alias("ips_weighted"),
    )


def ips_stats_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Schools, mean and exact median index per county and year.

    The exact percentile keeps a value-to-count map per group, bounded by the
    number of distinct index values rather than by the rows.
    """
    return syi(spark, root).groupBy("dept_code", "school_year").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.avg("ips").alias("ips_avg"),
        F.median("ips").alias("ips_median"),
    )


def band_counts_by_academy(spark: SparkSession, root: str) -> DataFrame:
    """Schools and total headcount per academy, year and band."""
    return (
        banded(syi(spark, root))
        .groupBy("academy", "school_year", "ips_band")
        .agg(
            F.count(F.lit(1)).alias("n_schools"),
            F.coalesce(F.sum("headcount"), F.lit(0)).alias("total_headcount"),
        )
    )


def band_mix_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Share of school-years in each band per sector and level."""
    counts = banded(syi(spark, root)).groupBy("sector", "school_level", "ips_band").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    total = F.sum("n_rows").over(Window.partitionBy("sector", "school_level"))
    return counts.withColumn("share", F.col("n_rows") / total)


PUBLIC = "public"
PRIVATE = "privé sous contrat"


def sector_gap_by_academy(spark: SparkSession, root: str) -> DataFrame:
    """Mean index of public and private schools and the gap, per academy and year."""
    out = syi(spark, root).groupBy("academy", "school_year").agg(
        F.avg(F.when(F.col("sector") == PUBLIC, F.col("ips"))).alias("public_avg"),
        F.avg(F.when(F.col("sector") == PRIVATE, F.col("ips"))).alias("private_avg"),
    )
    return out.withColumn("gap", F.col("private_avg") - F.col("public_avg"))


BIN_WIDTH = 5


def ips_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of the index in 5-point bins by level and year."""
    bin_start = (F.floor(F.col("ips") / BIN_WIDTH) * BIN_WIDTH).cast("double")
    return (
        syi(spark, root)
        .withColumn("bin_start", bin_start)
        .groupBy("school_level", "school_year", "bin_start")
        .agg(F.count(F.lit(1)).alias("n_schools"))
    )


def ips_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Each school-year's index with the previous year's index and the change.

    A window per school (at most one row per year) finds the previous row; it
    counts only when its year is exactly one before.
    """
    w = Window.partitionBy("school_level", "uai").orderBy("school_year")
    df = syi(spark, root).select("school_level", "uai", "school_year", "ips")
    prev_year = F.lag(year_start("school_year")).over(w)
    prev_ips = F.when(prev_year == year_start("school_year") - 1, F.lag("ips").over(w))
    return df.withColumn("prev_ips", prev_ips).withColumn("change", F.col("ips") - F.col("prev_ips"))


def school_ips_history(spark: SparkSession, root: str) -> DataFrame:
    """Per school: years covered and the index in its first and last year."""
    out = syi(spark, root).groupBy("school_level", "uai").agg(
        F.min("school_year").alias("first_year"),
        F.max("school_year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.min_by("ips", "school_year").alias("ips_first"),
        F.max_by("ips", "school_year").alias("ips_last"),
    )
    return out.withColumn("ips_change", F.col("ips_last") - F.col("ips_first"))


def headcount_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Headcount with subtotals by academy, county, sector and a grand total."""
    out = syi(spark, root).rollup("academy", "dept_code", "sector").agg(
        F.grouping_id().alias("_gid"),
        F.sum("headcount").alias("total_headcount"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    depth = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return out.select(
        "academy", "dept_code", "sector", depth.cast("int").alias("depth"), "total_headcount", "n_rows"
    )


def band_pivot_by_academy(spark: SparkSession, root: str) -> DataFrame:
    """Schools per band as columns, one row per academy and year."""
    out = (
        banded(syi(spark, root))
        .groupBy("academy", "school_year")
        .pivot("ips_band", list(BAND_LABELS))
        .agg(F.count(F.lit(1)))
    )
    return out.select(
        "academy",
        "school_year",
        *[
            F.coalesce(F.col(label), F.lit(0)).cast("long").alias(name)
            for label, name in ((BAND_LOW, "n_faible"), (BAND_MEDIUM, "n_moyen"), (BAND_HIGH, "n_eleve"))
        ],
    )


def ips_trend_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Per county: least-squares slope of index against the school year's first year."""
    x = year_start("school_year").cast("double")
    return syi(spark, root).groupBy("dept_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.regr_slope("ips", x).alias("slope"),
        F.regr_intercept("ips", x).alias("intercept"),
    )


# Files of the table for lookups; each should hold some hundred megabytes.
LOOKUP_FILES = 16


def index_for_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Index rows stored for lookups by county and by school name alike.

    A filter on either column skips most files; returns the table as stored.
    """
    folder = job_folder(spark, "index_for_lookups", root)
    table_overwrite(index_rows(spark, root), f"{folder}/index_rows")
    rows = table_scan(spark, f"{folder}/index_rows")
    return table_scan(spark, interleaved_write(rows, f"{folder}/by_county_and_name", ["dept_code", "school_name"], LOOKUP_FILES))


def conflicting_index_rows(spark: SparkSession, root: str) -> DataFrame:
    """School-years published with more than one index value."""
    values = distinct_values(parsed_index_rows(raw_index_rows(spark, root)))
    out = values.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_values"), F.min("ips").alias("ips_min"), F.max("ips").alias("ips_max")
    )
    return out.where(F.col("n_values") >= 2)


def invalid_index_values(spark: SparkSession, root: str) -> DataFrame:
    """Index rows whose index text is missing, empty or not a number."""
    rows = raw_index_rows(spark, root)
    reason = (
        F.when(F.col("ips").isNull(), F.lit("missing"))
        .when(trim_space("ips") == "", F.lit("empty"))
        .when(parse_index("ips").isNull(), F.lit("not_numeric"))
    )
    return rows.select(
        "school_level", "uai", "school_year", F.col("ips").alias("ips_raw"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# --------------------------------------------------------------------------
# SQL stating each result (DuckDB dialect), used by the tests
# --------------------------------------------------------------------------

INDEX_CTES_SQL = f"""
raw_index AS (
  SELECT 'ecole' AS school_level, * FROM ips_ecole
  UNION ALL
  SELECT 'college' AS school_level, * FROM ips_college
),
parsed AS (
  SELECT school_level, school_year, academy, dept_code, department, uai, school_name,
         commune_code, commune_name, sector, headcount, {PARSE_IPS_SQL.format(c='ips')} AS ips
  FROM raw_index
),
index_rows AS (
  SELECT DISTINCT * FROM parsed WHERE ips IS NOT NULL AND NOT isnan(ips)
),
syi AS (
  SELECT school_level, uai, school_year, min(academy) AS academy, min(dept_code) AS dept_code,
         min(sector) AS sector, avg(DISTINCT ips) AS ips, max(headcount) AS headcount,
         count(DISTINCT ips) AS n_values
  FROM index_rows GROUP BY school_level, uai, school_year
),
syi_banded AS (
  SELECT *, CASE WHEN ips < 80 THEN 'Faible' WHEN ips < 120 THEN 'Moyen' ELSE 'Élevé' END AS ips_band
  FROM syi
)
"""

INDEX_ROWS_SQL = f"WITH {INDEX_CTES_SQL} SELECT * FROM index_rows"
SCHOOL_YEAR_INDEX_SQL = f"WITH {INDEX_CTES_SQL} SELECT * FROM syi"

TOP_IPS_SCHOOLS_BY_DEPARTMENT_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT * FROM (
  SELECT dept_code, school_year, school_level,
         CAST(row_number() OVER (PARTITION BY dept_code, school_year, school_level
                                 ORDER BY ips DESC, uai ASC) AS INTEGER) AS rank,
         uai, ips
  FROM syi) WHERE rank <= 5"""

IPS_PERCENT_RANK_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT school_level, uai, school_year, academy, ips,
       percent_rank() OVER (PARTITION BY academy, school_year, school_level ORDER BY ips) AS pct_rank
FROM syi"""

IPS_STATS_BY_ACADEMY_YEAR_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT academy, school_year, school_level, count(*) AS n_schools, avg(ips) AS ips_avg,
       min(ips) AS ips_min, max(ips) AS ips_max,
       sum(ips * headcount) / nullif(sum(headcount), 0) AS ips_weighted
FROM syi GROUP BY academy, school_year, school_level"""

IPS_STATS_BY_DEPARTMENT_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT dept_code, school_year, count(*) AS n_schools, avg(ips) AS ips_avg,
       quantile_cont(ips, 0.5) AS ips_median
FROM syi GROUP BY dept_code, school_year"""

BAND_COUNTS_BY_ACADEMY_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT academy, school_year, ips_band, count(*) AS n_schools,
       CAST(coalesce(sum(headcount), 0) AS BIGINT) AS total_headcount
FROM syi_banded GROUP BY academy, school_year, ips_band"""

BAND_MIX_BY_SECTOR_SQL = f"""WITH {INDEX_CTES_SQL},
c AS (SELECT sector, school_level, ips_band, count(*) AS n_rows
      FROM syi_banded GROUP BY sector, school_level, ips_band)
SELECT sector, school_level, ips_band, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY sector, school_level) AS share
FROM c"""

SECTOR_GAP_BY_ACADEMY_SQL = f"""WITH {INDEX_CTES_SQL},
g AS (SELECT academy, school_year,
             avg(CASE WHEN sector = 'public' THEN ips END) AS public_avg,
             avg(CASE WHEN sector = 'privé sous contrat' THEN ips END) AS private_avg
      FROM syi GROUP BY academy, school_year)
SELECT academy, school_year, public_avg, private_avg, private_avg - public_avg AS gap FROM g"""

IPS_DISTRIBUTION_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT school_level, school_year, CAST(5 * floor(ips / 5) AS DOUBLE) AS bin_start,
       count(*) AS n_schools
FROM syi GROUP BY ALL"""

IPS_YEAR_OVER_YEAR_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT s.school_level, s.uai, s.school_year, s.ips, p.ips AS prev_ips, s.ips - p.ips AS change
FROM syi s LEFT JOIN syi p
  ON p.school_level = s.school_level AND p.uai = s.uai
 AND CAST(substr(p.school_year, 1, 4) AS INTEGER) = CAST(substr(s.school_year, 1, 4) AS INTEGER) - 1"""

SCHOOL_IPS_HISTORY_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT school_level, uai, min(school_year) AS first_year, max(school_year) AS last_year,
       count(*) AS n_years, arg_min(ips, school_year) AS ips_first,
       arg_max(ips, school_year) AS ips_last,
       arg_max(ips, school_year) - arg_min(ips, school_year) AS ips_change
FROM syi GROUP BY school_level, uai"""

HEADCOUNT_ROLLUP_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT academy, dept_code, sector,
       CAST(CASE grouping(academy, dept_code, sector) WHEN 0 THEN 3 WHEN 1 THEN 2
            WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS depth,
       CAST(sum(headcount) AS BIGINT) AS total_headcount, count(*) AS n_rows
FROM syi GROUP BY ROLLUP (academy, dept_code, sector)"""

BAND_PIVOT_BY_ACADEMY_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT academy, school_year,
       count(*) FILTER (WHERE ips_band = 'Faible') AS n_faible,
       count(*) FILTER (WHERE ips_band = 'Moyen') AS n_moyen,
       count(*) FILTER (WHERE ips_band = 'Élevé') AS n_eleve
FROM syi_banded GROUP BY academy, school_year"""

IPS_TREND_BY_DEPARTMENT_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT dept_code, count(*) AS n_rows,
       regr_slope(ips, CAST(substr(school_year, 1, 4) AS DOUBLE)) AS slope,
       regr_intercept(ips, CAST(substr(school_year, 1, 4) AS DOUBLE)) AS intercept
FROM syi GROUP BY dept_code"""

CONFLICTING_INDEX_ROWS_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT school_level, uai, school_year, count(DISTINCT ips) AS n_values,
       min(ips) AS ips_min, max(ips) AS ips_max
FROM index_rows GROUP BY school_level, uai, school_year HAVING count(DISTINCT ips) >= 2"""

INVALID_INDEX_VALUES_SQL = f"""WITH {INDEX_CTES_SQL},
r AS (
  SELECT school_level, uai, school_year, ips AS ips_raw,
         CASE WHEN ips IS NULL THEN 'missing'
              WHEN regexp_replace(ips, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
              WHEN ({PARSE_IPS_SQL.format(c='ips')}) IS NULL THEN 'not_numeric' END AS reason
  FROM raw_index)
SELECT * FROM r WHERE reason IS NOT NULL"""


def ips_band_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Schools moving between index bands from one school year to the next.

    Each school-year is paired with the same school's next consecutive year
    by a window per school (at most one row per year), then counted per
    level, academy of the first year, year and band pair.
    """
    w = Window.partitionBy("school_level", "uai").orderBy("school_year")
    df = banded(syi(spark, root)).select("school_level", "uai", "school_year", "academy", "ips_band")
    nxt_year = F.lead("school_year").over(w)
    nxt_band = F.lead("ips_band").over(w)
    pairs = df.select(
        "school_level",
        "academy",
        "school_year",
        nxt_year.alias("next_year"),
        F.col("ips_band").alias("from_band"),
        nxt_band.alias("to_band"),
    ).where(year_start("next_year") == year_start("school_year") + 1)
    return pairs.groupBy("school_level", "academy", "school_year", "next_year", "from_band", "to_band").agg(
        F.count(F.lit(1)).alias("n_schools")
    )


IPS_BAND_TRANSITIONS_SQL = f"""WITH {INDEX_CTES_SQL}
SELECT a.school_level, a.academy, a.school_year, b.school_year AS next_year,
       a.ips_band AS from_band, b.ips_band AS to_band, count(*) AS n_schools
FROM syi_banded a JOIN syi_banded b
  ON a.school_level = b.school_level AND a.uai = b.uai
 AND CAST(substr(b.school_year, 1, 4) AS INTEGER) = CAST(substr(a.school_year, 1, 4) AS INTEGER) + 1
GROUP BY ALL"""
