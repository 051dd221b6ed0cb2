"""Streaming jobs: empty starts, stop and restart, equality with batch results."""

from __future__ import annotations

import os

from tests.compare import same_rows
from vitalspark.operators.vitals import patient_means
from vitalspark.session import fresh_path
from vitalspark.sources.tables import VITALS_SCHEMA
from vitalspark.streaming import jobs

# Made-up readings of three patients, one without a number, one with NaN and a late copy.
ROWS = [
    (1, 36.5, 80.0, 16.0, 120.0, 70.0, "2020-01-01 10:00:00", "2020-01-01 10:05:00"),
    (1, 37.5, 90.0, float("nan"), 130.0, 80.0, "2020-01-01 11:00:00", "2020-01-01 11:02:00"),
    (2, 38.0, 100.0, 20.0, 110.0, 60.0, "2020-01-01 12:00:00", "2020-01-03 13:00:00"),
    (None, 36.0, 70.0, 15.0, 100.0, 65.0, "2020-01-01 12:30:00", "2020-01-01 12:31:00"),
    (3, None, 75.0, 18.0, 125.0, 75.0, "2020-01-02 09:00:00", "2020-01-02 09:01:00"),
    (1, 37.5, 90.0, float("nan"), 130.0, 80.0, "2020-01-01 11:00:00", "2020-01-04 08:00:00"),
]


def _frame(spark, rows):
    from pyspark.sql import functions as F
    raw = spark.createDataFrame(rows, "No bigint, T double, P double, R double, NBPS double, NBPD double, "
                                      "taken_at string, received_at string")
    return raw.select(*[c for c in raw.columns if not c.endswith("_at")],
                      F.to_timestamp("taken_at").alias("taken_at"), F.to_timestamp("received_at").alias("received_at"))


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _run(spark, landing, work):
    stream = spark.readStream.schema(VITALS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.start_patient_means(stream, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    jobs.start_late_readings(
        spark.readStream.schema(VITALS_SCHEMA).parquet(landing), f"{work}/late", f"{work}/late_checkpoint"
    ).awaitTermination()


def test_stream_survives_empty_start_and_restart(spark):
    work = fresh_path(spark, "test_stream")
    landing = f"{work}/landing"
    os.makedirs(_local(landing), exist_ok=True)
    _run(spark, landing, work)
    assert jobs.read_patient_means(spark, f"{work}/table").count() == 0
    assert jobs.read_late_readings(spark, f"{work}/late").count() == 0
    first, second = ROWS[:3], ROWS[3:]
    _frame(spark, first).coalesce(1).write.mode("append").parquet(landing)
    _run(spark, landing, work)
    _frame(spark, second).coalesce(1).write.mode("append").parquet(landing)
    _run(spark, landing, work)
    got = [tuple(r) for r in jobs.read_patient_means(spark, f"{work}/table").collect()]
    want = [tuple(r) for r in patient_means(_frame(spark, ROWS)).collect()]
    same_rows(got, want)
    late = {(r["No"], r["delay_minutes"]) for r in jobs.read_late_readings(spark, f"{work}/late").collect()}
    assert late == {(2, 49 * 60), (1, 69 * 60)}


def test_versions_and_hours_add_up_over_batches_without_state(spark):
    work = fresh_path(spark, "test_stream")
    for row in ROWS:
        _frame(spark, [row]).coalesce(1).write.mode("append").parquet(f"{work}/landing")

    def readings():
        return spark.readStream.schema(VITALS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")

    upserts, aside = jobs.start_vitals_upsert(readings(), f"{work}/versions", f"{work}/c1", f"{work}/aside", f"{work}/c2")
    hourly = jobs.start_hourly(readings(), f"{work}/hours", f"{work}/c3")
    for query in (upserts, aside, hourly):
        query.awaitTermination()
        assert len(query.recentProgress) >= len(ROWS)
        assert not any(p["stateOperators"] for p in query.recentProgress)
    found = {(r["No"], r["taken_at"].hour): (r["received_at"].day, r["T"], r["R"], r["n_versions"])
             for r in jobs.read_vitals_upsert(spark, f"{work}/versions").collect()}
    assert found == {(1, 10): (1, 36.5, 16.0, 1), (1, 11): (4, 37.5, None, 2), (2, 12): (3, 38.0, 20.0, 1), (3, 9): (2, None, 18.0, 1)}
    hours = {r["hour"].hour: (r["n_readings"], r["n_patients"], r["mean_T"], r["mean_P"]) for r in jobs.read_hourly(spark, f"{work}/hours").collect()}
    assert hours == {10: (1, 1, 36.5, 80.0), 11: (1, 1, 37.5, 90.0), 9: (1, 1, None, 75.0)}
