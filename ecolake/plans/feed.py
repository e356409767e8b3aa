"""Reports and tables built from the enrolment feed.

The feed is a log: a message is identified by its position (topic,
partition, offset), and rows sharing a position are repeated deliveries of
the same message.  Streaming jobs keep their tables and checkpoints in the
job folder under the session's shared checkpoint folder, so a rerun resumes
instead of starting over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolake.operators.conform import union_by_name
from ecolake.functions import index_band, ratio
from ecolake.plans.enrolment import ENROLMENT_CTES_SQL, enrolment_values
from ecolake.plans.index import INDEX_CTES_SQL, syi
from ecolake.settings import job_folder
from ecolake.sources import landed
from ecolake.sources.json_feed import json_feed_scan as split_payloads, parsed_feed
from ecolake.sources.tables import table_overwrite, table_scan
from ecolake.streaming import feed as streams
from ecolake.streaming import history


def _feed_path(root: str) -> str:
    return landed.landed_path(root, "enrolment_feed")


def positions(feed: DataFrame) -> DataFrame:
    """One row per log position (repeated deliveries are identical)."""
    return feed.dropDuplicates(streams.POSITION)


def json_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed payload rows; payloads that are not valid JSON go to a quarantine table."""
    rows, quarantine = split_payloads(landed.load(spark, root, "enrolment_feed"))
    table_overwrite(quarantine, f"{job_folder(spark, 'json_feed_scan', root)}/feed_quarantine")
    return rows


def feed_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and UTC arrival day: messages, late messages, largest delay in seconds."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingest_ts") / F.lit(86_400_000_000)).cast("int"))
    return (
        positions(landed.load(spark, root, "enrolment_feed"))
        .groupBy("topic", day.alias("ingest_day"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(streams.is_late()).alias("n_late"),
            (F.max(streams.delay_micros()) / F.lit(1e6)).alias("max_delay_s"),
        )
    )


def known_schools(spark: SparkSession, root: str) -> DataFrame:
    """Every uai found in an index or enrolment table."""
    return union_by_name(
        *[landed.load(spark, root, name).select("uai") for name in landed.SOURCE_TABLES]
    ).distinct()


def feed_orphan_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload names a school found in no index or enrolment table."""
    msgs = parsed_feed(positions(landed.load(spark, root, "enrolment_feed"))).where("valid")
    msgs = msgs.select("msg_id", "msg_key", F.col("p.uai").alias("payload_uai"), "event_ts")
    known = known_schools(spark, root)
    return msgs.join(known, msgs.payload_uai == known.uai, "left_anti")


def feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed feed into a raw table by appending; return the table."""
    folder = job_folder(spark, "feed_stream_ingest", root)
    table = f"{folder}/bronze_enrolment_feed"
    streams.stream_ingest(streams.feed_stream(spark, _feed_path(root)), table, f"{folder}/_checkpoint")
    return spark.read.schema(landed.FEED_SCHEMA).parquet(table)


def feed_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into a table holding each logged message once; return the table."""
    folder = job_folder(spark, "feed_stream_dedup", root)
    table = f"{folder}/feed_messages"
    streams.stream_dedup(streams.feed_stream(spark, _feed_path(root)), table, f"{folder}/_checkpoint")
    return spark.read.schema(landed.FEED_SCHEMA).parquet(table)


def feed_upsert_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Current enrolment per level, uai and year after the feed's upserts and deletes.

    The stream merges changes in its state and logs changed keys per batch;
    the run then publishes the current rows as the table it returns.
    """
    folder = job_folder(spark, "feed_upsert_enrolment", root)
    log = f"{folder}/enrolment_changes"
    streams.stream_upsert(streams.feed_stream(spark, _feed_path(root)), log, f"{folder}/_checkpoint")
    return streams.publish_current(spark, log, f"{folder}/enrolment_current")


def merge_changes(published: DataFrame, changes: DataFrame) -> DataFrame:
    """Published enrolment with each key's deciding change applied.

    ``changes`` has one record per key and keeps deletes (see
    ``ecolake.streaming.feed.merge_new_batches``).  ``published`` may itself be the
    result of a merge: its published figures are kept, so merging the same
    changes again gives the same table.
    """
    key = ["school_level", "uai", "school_year"]
    old, new = published.alias("old"), changes.withColumn("found", F.lit(True)).alias("new")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in key])
    merged = old.join(new, same, "full_outer").where("new.found is null or new.op is null or new.op <> 'delete'")

    def value(name: str, change: str) -> Column:
        return F.when(F.col("new.found"), F.col(f"new.{change}")).otherwise(F.col(f"old.{name}")).alias(name)

    return merged.select(
        *[value(k, k) for k in key],
        value("pupils", "pupils"),
        value("n_classes", "classes"),
        F.when(F.col("new.found"), "feed").otherwise(F.col("old.source")).alias("source"),
        F.col("old.published_pupils").alias("published_pupils"),
    )


def current_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Published enrolment brought up to date by the feed's upserts and deletes.

    The published figures are stored as a table first; the feed's changes are
    merged as a stream, so a restarted run goes on after its last batch, and
    then applied to that table.
    """
    folder = job_folder(spark, "current_enrolment", root)
    published = enrolment_values(spark, root).select(
        "school_level", "uai", "school_year", "pupils", "n_classes", F.lit("published").alias("source"), F.col("pupils").alias("published_pupils")
    )
    table_overwrite(published, f"{folder}/enrolment_published")
    log = f"{folder}/enrolment_changes"
    streams.stream_upsert(streams.feed_stream(spark, _feed_path(root)), log, f"{folder}/_checkpoint")
    current = merge_changes(table_scan(spark, f"{folder}/enrolment_published"), streams.merge_new_batches(spark, log, f"{folder}/enrolment_state"))
    table_overwrite(current, f"{folder}/enrolment_current")
    return table_scan(spark, f"{folder}/enrolment_current")


def enrolment_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each school's enrolment with the time it was valid.

    ``ecolake.streaming.history.enrolment_at`` gives the figures of a past moment.
    """
    folder = job_folder(spark, "enrolment_history", root)
    table = f"{folder}/enrolment_versions"
    history.stream_history(streams.feed_stream(spark, _feed_path(root)), table, f"{folder}/_checkpoint")
    return history.read_history(spark, table)


def enrolment_known_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Schools, classes and pupils as they were known when each month began.

    Shows how far figures published at a given date were from today's.
    """
    return history.totals_by_month(enrolment_history(spark, root))


def feed_pupils_by_academy(spark: SparkSession, root: str) -> DataFrame:
    """Current pupils and classes per academy, year and level from the merged feed state."""
    current = feed_upsert_enrolment(spark, root)
    academy = enrolment_values(spark, root).groupBy("school_level", "uai").agg(F.min("academy").alias("academy"))
    joined = current.join(academy, ["school_level", "uai"], "left")
    return joined.groupBy("academy", "school_year", "school_level").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.coalesce(F.sum("pupils"), F.lit(0)).alias("pupils"),
        F.coalesce(F.sum("classes"), F.lit(0)).alias("classes"),
    )


def feed_class_size_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Pupils per class, from the merged feed state, per index band, level and school year.

    Each current school-year takes the band of its school's latest published
    index (the index lags the enrolment by a year); schools without any index
    form their own group with a null band.  Pupils and classes are summed over
    rows reporting both.
    """
    current = feed_upsert_enrolment(spark, root)
    latest = syi(spark, root).groupBy("school_level", "uai").agg(
        F.max_by("ips", "school_year").alias("ips")
    )
    joined = current.join(latest, ["school_level", "uai"], "left").withColumn(
        "ips_band", F.when(F.col("ips").isNotNull(), index_band("ips"))
    )
    both = F.col("pupils").isNotNull() & F.col("classes").isNotNull()
    out = joined.groupBy("ips_band", "school_level", "school_year").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.sum(F.when(both, F.col("pupils"))).alias("pupils"),
        F.sum(F.when(both, F.col("classes"))).alias("classes"),
    )
    return out.withColumn("pupils_per_class", ratio("pupils", "classes"))


def feed_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic and event hour, with the late ones, from the streamed feed."""
    folder = job_folder(spark, "feed_hourly_counts", root)
    table = f"{folder}/feed_hourly_counts"
    streams.stream_hourly_counts(streams.feed_stream(spark, _feed_path(root)), table, f"{folder}/_checkpoint")
    return table_scan(spark, table)


# Hours close this long after the latest event time seen.
LATENESS_ALLOWANCE = "6 hours"


def watermarked_counts(spark: SparkSession, landing: str, folder: str, allowance: str = LATENESS_ALLOWANCE) -> DataFrame:
    """Hourly counts over the feed files landed at ``landing``, closed after ``allowance``.

    Files are taken one per micro-batch, so the watermark advances as they
    arrive; a message for an hour that closed in an earlier batch is dropped.
    """
    table = f"{folder}/feed_watermarked_counts"
    stream = streams.feed_stream(spark, landing, max_files_per_trigger=1)
    streams.stream_watermarked_counts(stream, table, f"{folder}/_checkpoint", allowance)
    return table_scan(spark, table)


# --------------------------------------------------------------------------
# SQL stating each result (DuckDB dialect), used by the tests
# --------------------------------------------------------------------------

FEED_POSITIONS_SQL = """
pos AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, kpartition, msg_offset ORDER BY msg_id) AS rn
    FROM enrolment_feed) WHERE rn = 1
)"""

FEED_LATE_ARRIVALS_SQL = f"""WITH {FEED_POSITIONS_SQL}
SELECT topic, CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_day, count(*) AS n_messages,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000) AS n_late,
       max(epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS max_delay_s
FROM pos GROUP BY ALL"""

FEED_HOURLY_COUNTS_SQL = f"""WITH {FEED_POSITIONS_SQL}
SELECT topic, timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS event_hour,
       count(*) AS n_messages,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000) AS n_late
FROM pos GROUP BY ALL"""

FEED_STREAM_INGEST_SQL = "SELECT * FROM enrolment_feed"

FEED_STREAM_DEDUP_SQL = f"""WITH {FEED_POSITIONS_SQL}
SELECT msg_id, topic, kpartition, msg_offset, msg_key, payload, event_ts, ingest_ts FROM pos"""

# A payload is valid JSON when DuckDB's parser accepts it as an object.
FEED_ORPHAN_MESSAGES_SQL = f"""WITH {FEED_POSITIONS_SQL},
v AS (SELECT msg_id, msg_key, json_extract_string(payload, '$.uai') AS payload_uai, event_ts
      FROM pos WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
known AS (SELECT uai FROM ips_ecole UNION SELECT uai FROM ips_college
          UNION SELECT uai FROM effectifs_ecole UNION SELECT uai FROM effectifs_college)
SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.uai = v.payload_uai)"""

_CHANGES_SQL = f"""{FEED_POSITIONS_SQL},
v AS (SELECT * FROM pos WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
c AS (
  SELECT json_extract_string(payload, '$.level') AS school_level,
         json_extract_string(payload, '$.uai') AS uai,
         json_extract_string(payload, '$.school_year') AS school_year,
         json_extract_string(payload, '$.op') AS op,
         CASE WHEN regexp_matches(json_extract_string(payload, '$.classes'),
                                CASE json_type(payload, '$.classes') WHEN 'VARCHAR' THEN '^[0-9]+$' ELSE '^-?[0-9]+$' END)
              THEN TRY_CAST(json_extract_string(payload, '$.classes') AS BIGINT) END AS classes,
         CASE WHEN json_extract(payload, '$.pupils') IS NOT NULL
              AND json_type(payload, '$.pupils') <> 'NULL' THEN
           (SELECT coalesce(sum(TRY_CAST(x AS BIGINT)), 0)
            FROM (SELECT unnest(map_values(CAST(json_extract(payload, '$.pupils') AS MAP(VARCHAR, BIGINT)))) AS x))
         END AS pupils,
         event_ts AS last_event_ts, msg_id AS last_msg_id
  FROM v),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY school_level, uai, school_year
                                 ORDER BY last_event_ts DESC, last_msg_id DESC) AS rn
    FROM c) WHERE rn = 1)"""

FEED_UPSERT_ENROLMENT_SQL = f"""WITH {_CHANGES_SQL}
SELECT school_level, uai, school_year, classes, pupils, last_event_ts, last_msg_id
FROM latest WHERE op IS NULL OR op <> 'delete'"""

_VERSIONS_SQL = f"""{_CHANGES_SQL},
dated AS (
  SELECT *, lead(last_event_ts) OVER (PARTITION BY school_level, uai, school_year ORDER BY last_event_ts, last_msg_id) AS valid_to
  FROM c),
versions AS (
  SELECT school_level, uai, school_year, last_msg_id AS msg_id, classes, pupils, last_event_ts AS valid_from, valid_to
  FROM dated WHERE op IS NULL OR op <> 'delete')"""

ENROLMENT_HISTORY_SQL = f"WITH {_VERSIONS_SQL} SELECT * FROM versions"

# Looks up the versions valid at each month's start, one month at a time.
ENROLMENT_KNOWN_BY_MONTH_SQL = f"""WITH {_VERSIONS_SQL},
utc AS (
  SELECT *, timezone('UTC', valid_from) AS a, timezone('UTC', valid_to) AS b FROM versions),
spans AS (
  SELECT *, date_trunc('month', a - INTERVAL 1 microsecond) + INTERVAL 1 month AS first_month,
         date_trunc('month', b - INTERVAL 1 microsecond) + INTERVAL 1 month AS end_month
  FROM utc),
seen AS (SELECT * FROM spans WHERE end_month IS NULL OR first_month < end_month),
months AS (
  SELECT school_level, school_year, first_month AS m FROM seen
  UNION SELECT school_level, school_year, end_month FROM seen WHERE end_month IS NOT NULL)
SELECT m.school_level, m.school_year, CAST(m.m AS DATE) AS known_on, count(v.a) AS n_schools,
       CAST(coalesce(sum(v.classes), 0) AS BIGINT) AS classes, CAST(coalesce(sum(v.pupils), 0) AS BIGINT) AS pupils
FROM months m LEFT JOIN utc v ON v.school_level IS NOT DISTINCT FROM m.school_level
  AND v.school_year IS NOT DISTINCT FROM m.school_year AND v.a <= m.m AND (v.b IS NULL OR v.b > m.m)
GROUP BY ALL"""

CURRENT_ENROLMENT_SQL = f"""WITH {ENROLMENT_CTES_SQL}, {_CHANGES_SQL}
SELECT coalesce(l.school_level, e.school_level) AS school_level, coalesce(l.uai, e.uai) AS uai,
       coalesce(l.school_year, e.school_year) AS school_year,
       CASE WHEN l.last_msg_id IS NULL THEN e.pupils ELSE l.pupils END AS pupils,
       CASE WHEN l.last_msg_id IS NULL THEN e.n_classes ELSE l.classes END AS n_classes,
       CASE WHEN l.last_msg_id IS NULL THEN 'published' ELSE 'feed' END AS source, e.pupils AS published_pupils
FROM esy e FULL JOIN latest l ON e.school_level IS NOT DISTINCT FROM l.school_level
  AND e.uai IS NOT DISTINCT FROM l.uai AND e.school_year IS NOT DISTINCT FROM l.school_year
WHERE l.op IS NULL OR l.op <> 'delete'"""

FEED_PUPILS_BY_ACADEMY_SQL = f"""WITH {_CHANGES_SQL},
enrol_rows AS (
  SELECT 'ecole' AS school_level, uai, academy FROM effectifs_ecole
  UNION ALL SELECT 'college', uai, academy FROM effectifs_college),
acad AS (SELECT school_level, uai, min(academy) AS academy FROM enrol_rows GROUP BY ALL),
cur AS (SELECT * FROM latest WHERE op IS NULL OR op <> 'delete')
SELECT a.academy, c.school_year, c.school_level, count(*) AS n_schools,
       CAST(coalesce(sum(c.pupils), 0) AS BIGINT) AS pupils,
       CAST(coalesce(sum(c.classes), 0) AS BIGINT) AS classes
FROM cur c LEFT JOIN acad a ON a.school_level = c.school_level AND a.uai = c.uai
GROUP BY ALL"""

FEED_CLASS_SIZE_BY_BAND_SQL = f"""WITH {INDEX_CTES_SQL}, {_CHANGES_SQL},
cur AS (SELECT * FROM latest WHERE op IS NULL OR op <> 'delete'),
li AS (SELECT school_level, uai, arg_max(ips, school_year) AS ips FROM syi GROUP BY ALL),
j AS (
  SELECT c.school_level, c.school_year, c.pupils, c.classes,
         CASE WHEN li.ips IS NULL THEN NULL WHEN li.ips < 80 THEN 'Faible'
              WHEN li.ips < 120 THEN 'Moyen' ELSE 'Élevé' END AS ips_band
  FROM cur c LEFT JOIN li ON li.school_level = c.school_level AND li.uai = c.uai),
t AS (
  SELECT ips_band, school_level, school_year, count(*) AS n_schools,
         CAST(sum(CASE WHEN pupils IS NOT NULL AND classes IS NOT NULL THEN pupils END) AS BIGINT) AS pupils,
         CAST(sum(CASE WHEN pupils IS NOT NULL AND classes IS NOT NULL THEN classes END) AS BIGINT) AS classes
  FROM j GROUP BY ALL)
SELECT *, CAST(pupils AS DOUBLE) / nullif(classes, 0) AS pupils_per_class FROM t"""

JSON_FEED_SCAN_SQL = """
SELECT msg_id,
       json_extract_string(payload, '$.uai') AS uai,
       json_extract_string(payload, '$.school_year') AS school_year,
       json_extract_string(payload, '$.level') AS level,
       json_extract_string(payload, '$.op') AS op,
       CASE WHEN regexp_matches(json_extract_string(payload, '$.classes'),
                                CASE json_type(payload, '$.classes') WHEN 'VARCHAR' THEN '^[0-9]+$' ELSE '^-?[0-9]+$' END)
            THEN TRY_CAST(json_extract_string(payload, '$.classes') AS BIGINT) END AS classes,
       CASE WHEN json_type(payload, '$.pupils') = 'OBJECT'
            THEN CAST(json_extract(payload, '$.pupils') AS MAP(VARCHAR, BIGINT)) END AS pupils,
       json_extract_string(payload, '$.comment') AS comment
FROM enrolment_feed
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'"""
