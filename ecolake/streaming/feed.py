"""Streaming the enrolment feed from its landing folder into tables.

Every consumer reads the landed files with the feed's declared schema, runs
with a checkpoint (so a restart resumes exactly after the last committed
micro-batch) and with ``availableNow`` (process what has landed, then stop);
the same code runs continuously with a processing-time trigger.

* ``stream_ingest``: stateless append of every row to a raw table.
* ``stream_dedup``: one row per log position (topic, partition, offset); the
  state holds ranges of offsets seen, not single messages.
* ``stream_upsert``: latest-event-wins merge of upserts and deletes keyed by
  level, uai and school year, kept in streaming state; changed keys are
  logged per batch, and publishing merges only new batches into the last state.
* ``stream_hourly_counts``: messages per topic and event hour, late ones
  always counted (complete-mode aggregation).
* ``stream_watermarked_counts``: hourly counts that close after a lateness
  allowance; later messages for a closed hour are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecolake.settings import SESSION_SETTINGS
from ecolake.sources.json_feed import parsed_feed
from ecolake.sources.landed import FEED_SCHEMA

POSITION = ["topic", "kpartition", "msg_offset"]
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
LATE_AFTER_MICROS = 3600 * 1_000_000


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session on the same cluster for running a stream.

    Stateful operators keep one state-store partition per shuffle partition
    and visit every one of them in each micro-batch, so the count is sized
    for the stream (default: the cluster's cores) rather than inherited from
    a batch setting.  A restarted stream keeps the count recorded in its
    checkpoint.
    """
    session = spark.newSession()
    n = state_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(n))
    # State on the executors' disks instead of in their memory.
    session.conf.set("spark.sql.streaming.stateStore.providerClass", SESSION_SETTINGS["spark.sql.streaming.stateStore.providerClass"])
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session


def feed_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Streaming DataFrame over the feed files landed at ``landing``.

    ``landing`` is a folder (or a file path or glob) of Parquet files with
    the feed's schema.  The stream runs in its own session (see
    ``stream_session``).
    """
    session = stream_session(spark, state_partitions)
    reader = session.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def kafka_feed_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str = "effectifs-ecole,effectifs-college",
    starting_offsets: str = "earliest",
    state_partitions: int | None = None,
) -> DataFrame:
    """The feed read directly from a Kafka-protocol log, in the feed's schema.

    Record position, key, value and log timestamp become ``topic``,
    ``kpartition``, ``msg_offset``, ``msg_key``, ``payload`` and
    ``ingest_ts``; ``msg_id`` and ``event_ts`` come from the record headers
    of those names (text), null when absent.  Needs the Spark Kafka connector
    on the classpath.
    """
    session = stream_session(spark, state_partitions)
    try:
        raw = (
            session.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .option("includeHeaders", "true")
            .load()
        )
    except AnalysisException as err:
        if "kafka" in str(err).lower():
            raise RuntimeError("the Spark Kafka connector is not installed; land the feed as files instead") from err
        raise

    def header(name: str) -> Column:
        values = F.filter("headers", lambda h: h["key"] == F.lit(name))
        return F.element_at(values, 1)["value"].cast("string")

    return raw.select(
        header("msg_id").cast("long").alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("kpartition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        header("event_ts").cast("timestamp").alias("event_ts"),
        F.col("timestamp").alias("ingest_ts"),
    )


def run_available(writer, checkpoint: str) -> None:
    """Process what has landed since the checkpoint, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def delay_micros() -> Column:
    return F.unix_micros("ingest_ts") - F.unix_micros("event_ts")


def is_late() -> Column:
    """Arrived more than one hour after the event."""
    return delay_micros() > F.lit(LATE_AFTER_MICROS)


def stream_ingest(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append every row unchanged; the file sink's log makes each batch land once."""
    run_available(stream.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)


# Offsets of a log partition that share one state entry.
SEGMENT = 1 << 20


def merged_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of whole numbers, both ends included, with touching ones made one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1] + 1])
    return starts[first], reach[np.concatenate([first[1:], [True]])]


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Rows whose offset lies in no range seen so far."""
    starts, ends = (np.array(x, np.int64) for x in state.get) if state.exists else (np.zeros(0, np.int64),) * 2
    for rows in batches:
        rows = rows.drop_duplicates("msg_offset")
        offset = rows["msg_offset"].to_numpy(np.int64)
        at = np.searchsorted(starts, offset, "right") - 1
        new = (at < 0) | (offset > ends[at]) if len(ends) else np.ones(len(offset), bool)
        if new.any():
            starts, ends = merged_ranges(np.append(starts, offset[new]), np.append(ends, offset[new]))
            yield rows[new]
    state.update((starts.tolist(), ends.tolist()))


def unique_positions(stream: DataFrame) -> DataFrame:
    """The stream with each log position kept once, however late it arrives.

    A log numbers its messages without gaps, so what has been seen is a few
    ranges of offsets: one for each stretch between messages still on their
    way.  The state keeps these ranges for every ``SEGMENT`` offsets of a log
    partition; it grows with the gaps, not with the messages, and a late
    message closes its gap.  Positions must not be null.
    """
    # As text, which keeps a null from turning ids into inexact numbers.
    rows = stream.withColumn("msg_id", F.col("msg_id").cast("string")).withColumn("segment", F.floor(F.col("msg_offset") / SEGMENT))
    kinds = ", ".join(f"{f.name} {'string' if f.name == 'msg_id' else f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)
    state = "starts array<bigint>, ends array<bigint>"
    unseen = rows.groupBy("topic", "kpartition", "segment").applyInPandasWithState(
        lambda key, batches, state: (rows[FEED_COLUMNS] for rows in _unseen(key, batches, state)), kinds, state, "append", "NoTimeout"
    )
    return unseen.withColumn("msg_id", F.col("msg_id").cast("long"))


def stream_dedup(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append each log position once (see ``unique_positions``)."""
    run_available(unique_positions(stream).writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)


# --------------------------------------------------------------------------
# Latest-event-wins merge
# --------------------------------------------------------------------------

STATE_SCHEMA = T.StructType(
    [
        T.StructField("school_level", T.StringType()),
        T.StructField("uai", T.StringType()),
        T.StructField("school_year", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("classes", T.LongType()),
        T.StructField("pupils", T.LongType()),
        T.StructField("last_event_ts", T.TimestampType()),
        T.StructField("last_msg_id", T.LongType()),
    ]
)
STATE_KEY = ["school_level", "uai", "school_year"]


def pupils_total(pupils: Column) -> Column:
    """Sum of a grade-to-count map; null when the map is absent."""
    return F.aggregate(F.map_values(pupils), F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))


def change_records(feed: DataFrame, *kept: str) -> DataFrame:
    """Feed rows with a valid payload as change records in the state's schema, then ``kept``."""
    p = parsed_feed(feed).where("valid")
    return p.select(
        F.col("p.level").alias("school_level"),
        F.col("p.uai").alias("uai"),
        F.col("p.school_year").alias("school_year"),
        F.col("p.op").alias("op"),
        F.col("p.classes").alias("classes"),
        pupils_total(F.col("p.pupils")).alias("pupils"),
        F.col("event_ts").alias("last_event_ts"),
        F.col("msg_id").alias("last_msg_id"),
        *kept,
    )


def latest_per_key(changes: DataFrame) -> DataFrame:
    """The deciding change per key: greatest event time, then greatest message id.

    Order-independent and idempotent, so merging a replayed or late batch
    gives the same state.  Deletes stay as tombstones, so that an older
    upsert arriving later cannot bring a deleted row back.
    """
    order = F.struct("last_event_ts", "last_msg_id")
    payload = F.struct(*[c for c in STATE_SCHEMA.fieldNames() if c not in STATE_KEY])
    latest = changes.groupBy(*STATE_KEY).agg(F.max_by(payload, order).alias("_s"))
    return latest.select(*STATE_KEY, "_s.*").select(*STATE_SCHEMA.fieldNames())


def current_rows(state: DataFrame) -> DataFrame:
    """Rows of the current table: every key whose deciding change is not a delete."""
    return state.where(F.col("op").isNull() | (F.col("op") != "delete")).drop("op")


def stream_upsert(stream: DataFrame, log_dir: str, checkpoint: str) -> None:
    """Merge the feed's upserts and deletes per key, batch by batch.

    The merge is a keyed ``max_by`` aggregation kept in the streaming state
    store, so a micro-batch costs in proportion to its own messages and the
    keys they touch, not to the whole table.  In update mode each batch emits
    the merged record of every key it changed; ``foreachBatch`` writes them
    to ``log_dir/batch=<id>`` (replacing that folder, so a replayed batch
    lands once).  The current table is the latest record per key over the
    log (``read_state``).
    """
    merged = latest_per_key(change_records(stream))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/batch={batch_id:012d}")

    run_available(merged.writeStream.outputMode("update").foreachBatch(append), checkpoint)


def read_state(spark: SparkSession, log_dir: str) -> DataFrame:
    """Latest merged record per key over the change log (deletes kept as tombstones)."""
    try:
        log = spark.read.schema(STATE_SCHEMA).parquet(f"{log_dir.rstrip('/')}/batch=*")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STATE_SCHEMA)
    return latest_per_key(log)


def _published(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """A published state and the last batch merged into it; -1 where there is none."""
    try:
        state = spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None, -1
    last = state.agg(F.max("last_batch")).first()[0]
    return (None, -1) if last is None else (state, last)


def merge_new_batches(spark: SparkSession, log_dir: str, states: str) -> DataFrame:
    """Bring the published state up to date from the batches logged since; return it.

    ``states`` holds two states in turn: the newer one is merged with the new
    batches into the place of the older one, so a run that stops half-way
    leaves the last state whole, and the next one starts from it.  Only new
    batches of the log are read.  Deletes stay as tombstones.
    """
    places = [f"{states.rstrip('/')}/{name}" for name in ("even", "odd")]
    found = [_published(spark, place) for place in places]
    newer = int(found[1][1] > found[0][1])
    state, last = found[newer]
    schema = T.StructType([*STATE_SCHEMA.fields, T.StructField("batch", T.LongType())])
    try:
        log = spark.read.schema(schema).option("basePath", log_dir).parquet(log_dir).where(F.col("batch") > last)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], schema)
    now = log.agg(F.max("batch")).first()[0]
    if now is None:
        return state.select(STATE_SCHEMA.fieldNames()) if state is not None else spark.createDataFrame([], STATE_SCHEMA)
    changes = log.drop("batch")
    merged = latest_per_key(changes if state is None else state.select(*changes.columns).unionByName(changes))
    merged.withColumn("last_batch", F.lit(now)).write.mode("overwrite").parquet(places[1 - newer])
    return spark.read.parquet(places[1 - newer]).select(STATE_SCHEMA.fieldNames())


def publish_current(spark: SparkSession, log_dir: str, table: str) -> DataFrame:
    """Write the current rows (deletes applied) as a table keyed by level, uai
    and school year, and return it as stored.

    Run after each streaming run; merges only the batches logged since the
    last one into the state kept beside the table (see ``merge_new_batches``).
    """
    state = merge_new_batches(spark, log_dir, f"{table.rstrip('/')}_state")
    current_rows(state).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


# --------------------------------------------------------------------------
# Counts
# --------------------------------------------------------------------------


def stream_hourly_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Messages and late messages per topic and event hour (UTC-aligned).

    Messages are first stored once each beside the table, then counted from
    there, so neither stream's state grows with them.  Complete mode re-emits
    every (topic, hour) group each batch; the group count is bounded by topics
    times hours.
    """
    messages = f"{table.rstrip('/')}_messages"
    stream_dedup(stream, messages, f"{checkpoint.rstrip('/')}_messages")
    counts = (
        stream.sparkSession.readStream.schema(FEED_SCHEMA).parquet(messages)
        .groupBy("topic", F.window("event_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(is_late()).alias("n_late"))
        .select("topic", F.col("w.start").alias("event_hour"), "n_messages", "n_late")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def stream_watermarked_counts(stream: DataFrame, table: str, checkpoint: str, allowance: str) -> None:
    """Hourly event-time counts, each hour emitted once the watermark passes it.

    The watermark trails the largest event time seen by ``allowance``; rows
    older than it are dropped, and so is the de-duplication state for them.
    """
    counts = (
        stream.withWatermark("event_ts", allowance)
        .dropDuplicatesWithinWatermark(POSITION)
        .groupBy("topic", F.window("event_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_messages")
    )
    run_available(counts.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)
