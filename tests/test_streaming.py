"""Feed streams across stops and restarts, over files landed in several goes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecolake.plans.feed import merge_changes
from ecolake.sources import landed
from ecolake.streaming import feed as streams
from ecolake.streaming import history
from ecolake.testing import bag_difference


def _land(feed, folder: str, part: int, lo: float, hi: float) -> None:
    """Land the feed rows whose arrival falls in [lo, hi) of the arrival range as one file set."""
    t = F.unix_micros("ingest_ts")
    bounds = feed.agg(F.min(t).alias("a"), F.max(t).alias("b")).first()
    span = bounds["b"] - bounds["a"] + 1
    sel = feed.where((t >= F.lit(bounds["a"] + int(lo * span))) & (t < F.lit(bounds["a"] + int(hi * span))))
    sel.write.mode("overwrite").parquet(f"{folder}/part={part}")


@pytest.fixture()
def feed(spark, sf001):
    return landed.load(spark, sf001, "enrolment_feed")


def test_ingest_resumes_without_loss_or_repeat(spark, feed, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"
    _land(feed, landing, 0, 0.0, 0.4)
    _land(feed, landing, 1, 0.4, 0.7)
    streams.stream_ingest(streams.feed_stream(spark, landing, 1), table, ckpt)
    first = spark.read.schema(landed.FEED_SCHEMA).parquet(table).count()
    _land(feed, landing, 2, 0.7, 1.01)
    streams.stream_ingest(streams.feed_stream(spark, landing, 1), table, ckpt)
    streams.stream_ingest(streams.feed_stream(spark, landing, 1), table, ckpt)
    out = spark.read.schema(landed.FEED_SCHEMA).parquet(table)
    assert 0 < first < out.count()
    assert bag_difference(out.toPandas(), feed.toPandas()) is None


def test_dedup_keeps_each_position_once_across_restarts(spark, feed, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/dedup", f"{scratch}/ckpt"
    _land(feed, landing, 0, 0.0, 0.5)
    streams.stream_dedup(streams.feed_stream(spark, landing, 1), table, ckpt)
    _land(feed, landing, 1, 0.5, 1.01)
    # The first half again: every message of it is a repeated delivery.
    _land(feed, landing, 2, 0.0, 0.5)
    streams.stream_dedup(streams.feed_stream(spark, landing, 1), table, ckpt)
    out = spark.read.schema(landed.FEED_SCHEMA).parquet(table)
    expected = feed.dropDuplicates(streams.POSITION)
    assert out.count() == expected.count() == feed.select(*streams.POSITION).distinct().count()
    assert bag_difference(out.toPandas(), expected.toPandas()) is None


def test_state_holds_ranges_not_messages(spark, scratch):
    # Made-up messages: offsets 0 to 9,999 of two partitions, some of them late.
    feed = spark.range(20_000).select(
        F.col("id").alias("msg_id"), F.lit("effectifs-ecole").alias("topic"), (F.col("id") % 2).cast("int").alias("kpartition"), F.floor(F.col("id") / 2).alias("msg_offset"),
        F.lit("k").alias("msg_key"), F.lit("{}").alias("payload"), F.current_timestamp().alias("event_ts"), F.current_timestamp().alias("ingest_ts"),
    )
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/dedup", f"{scratch}/ckpt"
    late = F.col("msg_offset").isin(5, 6, 7000)
    for part, rows in enumerate([feed.where(~late), feed.where(late), feed.where("msg_offset < 100")]):
        rows.write.parquet(f"{landing}/part={part}")
        streams.stream_dedup(streams.feed_stream(spark, landing, 1), table, ckpt)
        state = spark.read.format("statestore").load(ckpt).select("value.groupState.*").collect()
        gaps = 3 if part == 0 else 1
        assert [len(r["starts"]) for r in state] == [gaps, gaps]
    out = spark.read.schema(landed.FEED_SCHEMA).parquet(table)
    assert out.count() == out.select("msg_id").distinct().count() == 20_000


def test_ranges_merge():
    starts, ends = streams.merged_ranges(np.array([9, 0, 4, 3, 20]), np.array([9, 2, 8, 3, 25]))
    assert (starts.tolist(), ends.tolist()) == ([0, 20], [9, 25])


def test_publishing_reads_only_new_batches(spark, scratch):
    # Made-up changes: the newest first, then an older upsert of the deleted school.
    log, states = f"{scratch}/log", f"{scratch}/states"
    batches = [[("A", "delete", 9), ("B", "upsert", 1)], [("A", "upsert", 3), ("B", "upsert", 2)], [("C", "upsert", 1)]]
    for number, rows in enumerate(batches):
        changes = spark.createDataFrame([("ecole", u, "2024-2025", op, 1, 2, dt.datetime(2024, 9, at), at) for u, op, at in rows], streams.STATE_SCHEMA)
        changes.write.parquet(f"{log}/batch={number:012d}")
        state = streams.merge_new_batches(spark, log, states)
        if number:
            # What an earlier run has merged is not read again.
            spark.createDataFrame([("ecole", "X", "2024-2025", "upsert", 1, 2, dt.datetime(2030, 1, 1), 99)], streams.STATE_SCHEMA).write.parquet(f"{log}/batch={number - 1:012d}", mode="append")
    again = streams.merge_new_batches(spark, log, states)
    for rows in (state, again):
        assert {r["uai"]: (r["op"], r["last_msg_id"]) for r in rows.collect()} == {"A": ("delete", 9), "B": ("upsert", 2), "C": ("upsert", 1)}


def test_upsert_is_order_independent_and_restartable(spark, feed, scratch):
    landing, state, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    # The newest arrivals land first, the oldest last: late old events must not win.
    _land(feed, landing, 0, 0.6, 1.01)
    streams.stream_upsert(streams.feed_stream(spark, landing, 1), state, ckpt)
    _land(feed, landing, 1, 0.0, 0.3)
    _land(feed, landing, 2, 0.3, 0.6)
    streams.stream_upsert(streams.feed_stream(spark, landing, 1), state, ckpt)
    got = streams.publish_current(spark, state, f"{scratch}/current")
    expected = streams.current_rows(streams.latest_per_key(streams.change_records(feed)))
    assert bag_difference(got.select(*expected.columns).toPandas(), expected.toPandas()) is None
    assert got.count() == got.select(*streams.STATE_KEY).distinct().count()


def test_replayed_batch_lands_once(spark, feed, scratch):
    import os

    landing, log, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    _land(feed, landing, 0, 0.0, 0.5)
    _land(feed, landing, 1, 0.5, 1.01)
    streams.stream_upsert(streams.feed_stream(spark, landing, 1), log, ckpt)
    once = streams.read_state(spark, log).toPandas()
    # Forget the last commit, as if the job stopped after writing the batch:
    # the restart runs that batch again under the same id.
    commits = ckpt.replace("file:", "") + "/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    streams.stream_upsert(streams.feed_stream(spark, landing, 1), log, ckpt)
    streams.stream_upsert(streams.feed_stream(spark, landing, 1), log, ckpt)
    assert bag_difference(streams.read_state(spark, log).toPandas(), once) is None


def test_deletes_remove_rows_and_late_older_upserts_do_not_return(spark, scratch):
    # Made-up messages for two schools: an upsert, a newer delete, then an
    # older upsert arriving last; and a valid upsert followed by a truncated payload.
    rows = [
        (1, "effectifs-ecole", 0, 0, "X", '{"uai":"X","school_year":"2024-2025","level":"ecole","op":"upsert","classes":3,"pupils":{"cp":20,"ce1":22}}', "2024-09-02 08:00:00", "2024-09-02 08:00:01"),
        (2, "effectifs-ecole", 0, 1, "X", '{"uai":"X","school_year":"2024-2025","level":"ecole","op":"delete"}', "2024-09-03 08:00:00", "2024-09-03 08:00:01"),
        (3, "effectifs-ecole", 0, 2, "X", '{"uai":"X","school_year":"2024-2025","level":"ecole","op":"upsert","classes":"4","pupils":{"cp":1}}', "2024-09-02 09:00:00", "2024-09-20 08:00:00"),
        (4, "effectifs-ecole", 0, 3, "Y", '{"uai":"Y","school_year":"2024-2025","level":"ecole","op":"upsert","classes":"4","pupils":{"cp":1,"ce1":2}}', "2024-09-02 09:00:00", "2024-09-02 09:00:00"),
        (5, "effectifs-ecole", 0, 4, "Y", '{"uai":"Y","school_year":"2024-2', "2024-09-05 09:00:00", "2024-09-05 09:00:00"),
    ]
    df = spark.createDataFrame(rows, "msg_id long, topic string, kpartition int, msg_offset long, msg_key string, payload string, event_ts string, ingest_ts string")
    df = df.withColumn("event_ts", F.to_timestamp("event_ts")).withColumn("ingest_ts", F.to_timestamp("ingest_ts"))
    landing, log, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    for i in range(1, 6):
        # One landed file per message, in arrival order, one micro-batch each.
        df.where(F.col("msg_id") == i).coalesce(1).write.parquet(f"{landing}/part={i}")
        streams.stream_upsert(streams.feed_stream(spark, landing, 1), log, ckpt)
    got = streams.current_rows(streams.read_state(spark, log)).collect()
    assert [(r["uai"], r["classes"], r["pupils"], r["last_msg_id"]) for r in got] == [("Y", 4, 3, 4)]


def test_hourly_counts_match_batch(spark, feed, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/hourly", f"{scratch}/ckpt"
    _land(feed, landing, 0, 0.0, 0.5)
    _land(feed, landing, 1, 0.5, 1.01)
    _land(feed, landing, 2, 0.2, 0.4)
    streams.stream_hourly_counts(streams.feed_stream(spark, landing, 1), table, ckpt)
    got = spark.read.parquet(table)
    d = feed.dropDuplicates(streams.POSITION)
    expected = d.groupBy("topic", F.date_trunc("hour", "event_ts").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(streams.is_late()).alias("n_late")
    )
    assert bag_difference(got.toPandas(), expected.toPandas()) is None


def test_kafka_source_needs_its_connector(spark):
    import pytest

    try:
        stream = streams.kafka_feed_stream(spark, "localhost:9092")
    except RuntimeError as err:
        assert "connector" in str(err)
    else:
        # With the connector present the stream has the feed's columns.
        assert stream.columns == streams.FEED_COLUMNS
        pytest.skip("connector installed")


def test_merging_the_same_changes_again_changes_nothing(spark):
    # Made-up figures: one school updated, one closed, one new, one untouched.
    published = spark.createDataFrame(
        [("ecole", u, "2024-2025", 10, 1, "published", 10) for u in ("updated", "closed", "untouched")],
        "school_level string, uai string, school_year string, pupils long, n_classes long, source string, published_pupils long",
    )
    changes = spark.createDataFrame(
        [("ecole", "updated", "2024-2025", "upsert", None, 12), ("ecole", "closed", "2024-2025", "delete", None, None), ("ecole", None, "2024-2025", None, 2, 20)],
        "school_level string, uai string, school_year string, op string, classes long, pupils long",
    )
    once = merge_changes(published, changes)
    got = {r["uai"]: tuple(r)[3:] for r in once.collect()}
    assert got == {"updated": (12, None, "feed", 10), "untouched": (10, 1, "published", 10), None: (20, 2, "feed", None)}
    assert {r["uai"]: tuple(r)[3:] for r in merge_changes(once, changes).collect()} == got


def test_late_messages_split_stored_versions(spark, feed, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/versions", f"{scratch}/_checkpoint"
    for part, (lo, hi) in enumerate([(0.6, 1.01), (0.0, 0.3), (0.3, 0.7)]):
        _land(feed, landing, part, lo, hi)
        history.stream_history(streams.feed_stream(spark, landing, 1), table, ckpt)
    stored = history.read_history(spark, table)
    changes = streams.change_records(feed, *streams.POSITION)
    assert bag_difference(stored.toPandas(), history.versions(changes).toPandas()) is None
    # The figures of any moment are those of a merge that stopped there.
    for share in (0.3, 0.8, 1.0):
        moment = feed.agg(F.percentile_approx("event_ts", F.lit(share)).alias("t")).first()["t"]
        then = streams.current_rows(streams.latest_per_key(streams.change_records(feed.where(F.col("event_ts") <= F.lit(moment)))))
        at = history.enrolment_at(stored, moment)
        columns = ["school_level", "uai", "school_year", "classes", "pupils"]
        assert then.count() > 0
        assert bag_difference(at.select(*columns).toPandas(), then.select(*columns).toPandas()) is None


def test_versions_of_tied_and_deleted_rows(spark):
    # Made up for the test: a tie in event time, a delete, and a null key part.
    at = [dt.datetime(2024, 9, day) for day in range(1, 5)]
    rows = [(None, "upsert", 10, at[0], 1), (None, "upsert", 11, at[0], 2), (None, "delete", None, at[1], 3), (None, "upsert", 12, at[3], 4)]
    changes = spark.createDataFrame(
        [("ecole", uai, "2024-2025", op, 1, n, ts, i, "t", 0, i) for uai, op, n, ts, i in rows + rows[:1]],
        "school_level string, uai string, school_year string, op string, classes long, pupils long, last_event_ts timestamp, last_msg_id long, "
        "topic string, kpartition int, msg_offset long",
    )
    got = [(r.msg_id, r.valid_from, r.valid_to) for r in history.versions(changes).orderBy("msg_id").collect()]
    assert got == [(1, at[0], at[0]), (2, at[0], at[1]), (4, at[3], None)]


def test_history_is_not_dealt_out_by_school_year(spark, sf001, scratch, monkeypatch):
    # Most messages are about the current year, which a single task would then read.
    plans, real = [], history.replace_groups

    def replace(df, *args, **named):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        real(df, *args, **named)

    monkeypatch.setattr(history, "replace_groups", replace)
    stream = streams.feed_stream(spark, f"{sf001}/enrolment_feed.parquet")
    # As for a log that is too large to be sent to all tasks.
    stream.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history.stream_history(stream, f"{scratch}/versions", f"{scratch}/checkpoint")
    assert plans and all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)
