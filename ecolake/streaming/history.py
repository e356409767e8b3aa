"""Every version of each school's enrolment, with the time it was valid.

The feed's messages are logged as they arrive; the versions of the school years
that a micro-batch touches are then worked out anew from the log, so a late
message splits the version it falls into, and a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecolake.sources.landed import FEED_SCHEMA
from ecolake.sources.tables import replace_groups, tasks_for
from ecolake.streaming.feed import POSITION, STATE_KEY, STATE_SCHEMA, change_records, current_rows, run_available

VERSION_SCHEMA = T.StructType(
    [
        *[STATE_SCHEMA[name] for name in STATE_KEY],
        T.StructField("msg_id", T.LongType()),
        T.StructField("classes", T.LongType()),
        T.StructField("pupils", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)
_LOG_SCHEMA = T.StructType(
    [
        *STATE_SCHEMA.fields,
        *[FEED_SCHEMA[name] for name in POSITION],
        T.StructField("batch", T.LongType()),
        T.StructField("year_hash", T.StringType()),
    ]
)


def versions(changes: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per message that set figures, valid until the key's next message.

    ``changes`` are change records with their log position; repeated deliveries
    count once.  Messages are ordered by event time, then id.  A delete ends a
    version and starts none.  The keys are dealt to ``tasks`` tasks
    (default: the session's shuffle partitions).
    """
    # Dealt out by key once, for both the repeats and the order.
    once = changes.repartition(*[tasks] if tasks else [], *STATE_KEY).distinct()
    following = Window.partitionBy(*STATE_KEY).orderBy("last_event_ts", "last_msg_id")
    dated = once.withColumn("valid_to", F.lead("last_event_ts").over(following))
    return current_rows(dated).select(
        *STATE_KEY, F.col("last_msg_id").alias("msg_id"), "classes", "pupils", F.col("last_event_ts").alias("valid_from"), "valid_to"
    )


def stream_history(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the table of versions up to date from the feed.

    Each batch is logged beside the table, in a folder of its own for every
    school year; versions are replaced only for the school years it names, and
    only their part of the log is read.
    """
    log = f"{table.rstrip('/')}_log"
    year_hash = F.sha1(F.coalesce("school_year", F.lit("")).cast("binary"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("year_hash", year_hash).write.mode("overwrite").partitionBy("year_hash").parquet(f"{log}/batch={batch_id}")
        logged = spark.read.schema(_LOG_SCHEMA).option("basePath", log).parquet(log)
        touched = logged.where(F.col("batch") == batch_id).select("year_hash").distinct()
        # Sent to all tasks: dealt out by year, the log's current year would go to a single one.
        changes = logged.join(F.broadcast(touched), "year_hash", "left_semi").drop("year_hash", "batch")
        tasks = tasks_for(changes) or int(spark.conf.get("spark.sql.shuffle.partitions"))
        replace_groups(versions(changes, tasks), table, "school_year", tasks)

    run_available(change_records(stream, *POSITION).writeStream.foreachBatch(merge), checkpoint)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored versions."""
    return spark.read.schema(VERSION_SCHEMA).parquet(table).select(*VERSION_SCHEMA.fieldNames())


def enrolment_at(history: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The enrolment that was valid at ``moment``, one row per level, school and year."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def month_after(ts: str) -> Column:
    """The first day of a month (UTC) that begins at ``ts`` or next after it."""
    micros = F.unix_micros(ts)
    month = F.trunc(F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int")), "month")
    begins = F.unix_date(month).cast("long") * F.lit(86_400_000_000) == micros
    return F.when(begins, month).otherwise(F.add_months(month, 1))


def totals_by_month(history: DataFrame) -> DataFrame:
    """Schools, classes and pupils as known when each month began, per level and school year.

    Months without a change are left out.  A version adds its figures in the
    month it comes in and takes them away when it is replaced, so only sums of
    changes are put in order, not versions.
    """
    spans = history.withColumns({"start": month_after("valid_from"), "end": month_after("valid_to")})
    spans = spans.where("end is null or start < end")
    steps = F.array(F.struct(F.col("start").alias("known_on"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("known_on"), F.lit(-1).alias("sign")))
    changes = spans.select("*", F.inline(steps)).where("known_on is not null")
    figures = {"n_schools": F.lit(1), "classes": F.coalesce("classes", F.lit(0)), "pupils": F.coalesce("pupils", F.lit(0))}
    summed = changes.groupBy("school_level", "school_year", "known_on").agg(*[F.sum(F.col("sign") * value).alias(name) for name, value in figures.items()])
    until = Window.partitionBy("school_level", "school_year").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return summed.select("school_level", "school_year", "known_on", *[F.sum(name).over(until).alias(name) for name in figures])
