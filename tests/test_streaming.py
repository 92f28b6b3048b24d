"""Streaming jobs: equal to their batch counterparts, across restarts and late rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from hospflow.plans import cases
from hospflow.sources.streams import table_stream
from hospflow.sources.tables import HOSPITAL_COLUMNS
from hospflow.streaming import jobs
from hospflow.streaming.changelog import ChangelogSink, latest, run_available
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_case_totals_stream_equals_batch(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(jobs.case_totals_c76_stream(spark, path), path, cases.CASE_TOTALS_C76_SQL) > 0


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_event_dedupe(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(jobs.arrival_event_dedupe(spark, path), path, jobs.ARRIVAL_EVENT_DEDUPE_SQL) > 0


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_arrivals_per_feed(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(jobs.arrivals_per_feed_stream(spark, path), path, jobs.ARRIVALS_PER_FEED_SQL) > 0


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_landing_inventory(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(jobs.landing_inventory_stream(spark, path), path, jobs.LANDING_INVENTORY_SQL) > 0


def _event(i, when, path, size=10, kind="BlobCreated"):
    return Row(event_id=f"e{i}", event_type=kind, event_time=dt.datetime(2024, 1, 1) + dt.timedelta(hours=when),
               path=path, content_length=size)


def test_restart_with_late_and_repeated_events(spark, scratch_dir):
    # Made-up notifications arriving in three drops; the third holds redeliveries
    # and an event far older than everything before it.
    drops = [
        [_event(1, 10, "/lake/landing/SIHSUS/a.csv"), _event(2, 11, "/lake/landing/SIASUS/b.csv", 5)],
        [_event(3, 12, "/lake/landing/SIHSUS/a.csv", 30), _event(4, 13, "/lake/landing/SIHSUS/c.CSV"),
         _event(5, 14, "/lake/landing/SIHSUS/d.csv", 0)],
        [_event(1, 10, "/lake/landing/SIHSUS/a.csv"), _event(6, -500, "/lake/landing/SIASUS/e.csv", 7),
         _event(7, 15, "/elsewhere/SIHSUS/f.csv")],
    ]
    source = f"{scratch_dir}/events"
    schema = spark.createDataFrame(drops[0]).schema
    for i, drop in enumerate(drops):
        spark.createDataFrame(drop, schema).coalesce(1).write.mode("append").parquet(source)
        events = spark.readStream.schema(schema).parquet(source)
        run_available(jobs.dedupe_events(events), f"{scratch_dir}/ck-dedupe", "append",
                           path=f"{scratch_dir}/dedupe")
        run_available(jobs.arrivals_per_path(events), f"{scratch_dir}/ck-feed", "update",
                           sink=ChangelogSink(f"{scratch_dir}/feed"))
    kept = spark.read.schema(schema).parquet(f"{scratch_dir}/dedupe")
    assert sorted(r.event_id for r in kept.collect()) == [f"e{i}" for i in range(1, 8)]
    totals = jobs.folder_totals(latest(spark, f"{scratch_dir}/feed", ["folder", "path"], jobs.PER_PATH_SCHEMA))
    got = {r.folder: (r.events, r.files, r.bytes, r.last_event) for r in totals.collect()}
    assert got == {"SIHSUS": (2, 1, 30, dt.datetime(2024, 1, 1, 12)),
                   "SIASUS": (2, 2, 12, dt.datetime(2024, 1, 1, 11))}


def test_replayed_micro_batch_replaces_itself(spark, scratch_dir):
    sink = ChangelogSink(f"{scratch_dir}/log")
    first = spark.createDataFrame([Row(k="a", v=1), Row(k="b", v=2)])
    sink(first, 0)
    sink(spark.createDataFrame([Row(k="a", v=5)]), 1)
    sink(spark.createDataFrame([Row(k="a", v=5)]), 1)
    current = latest(spark, f"{scratch_dir}/log", ["k"], first.schema)
    assert sorted(tuple(r) for r in current.collect()) == [("a", 5), ("b", 2)]
    log = spark.read.parquet(f"{scratch_dir}/log")
    assert log.where(F.col("k") == "a").count() == 2


@pytest.mark.parametrize("job, table", [(jobs.case_totals_c76_stream, "hospital_admissions"), (jobs.arrivals_per_feed_stream, "arrival_events"),
                                        (jobs.landing_inventory_stream, "arrival_events"), (jobs.arrival_event_dedupe, "arrival_events")])
def test_small_files_share_a_micro_batch(spark, scratch_dir, monkeypatch, job, table):
    if table == "arrival_events":
        rows = spark.createDataFrame([_event(i, i, f"/lake/landing/SIHSUS/{i}.csv") for i in range(8)])
    else:  # made-up admissions
        known = {"DIAG_PRINC": "C760", "QT_DIARIAS": "2", "source_path": "/lake/landing/SIHSUS/SIH_SP_2010_01.csv"}
        rows = spark.range(8).select(*[F.lit(known.get(c)).cast("string").alias(c) for c in ("source_path", *HOSPITAL_COLUMNS)])
    rows.repartition(4).write.parquet(f"{scratch_dir}/{table}.parquet")
    queries = []
    monkeypatch.setattr(jobs, "run_available", lambda *args, **kwargs: queries.append(run_available(*args, **kwargs)))
    assert job(spark, scratch_dir).count() > 0
    assert [sum(p.numInputRows > 0 for p in q.recentProgress) for q in queries] == [1, 0]


def test_micro_batches_are_bounded_by_bytes(spark, scratch_dir):
    spark.range(40).repartition(4).write.parquet(f"{scratch_dir}/arrival_events.parquet")
    sizes = []
    run_available(table_stream(spark, scratch_dir, "arrival_events", batch_bytes=1), f"{scratch_dir}/checkpoint", "append",
                  sink=lambda rows, _: sizes.append(rows.count()))
    assert len(sizes) == 4 and sum(sizes) == 40
