"""Streaming jobs over readings and intake rows as they arrive.

Every job reads a stream, keeps its progress and state in a checkpoint folder,
and writes to a table under an output folder; stopping and restarting with the
same folders resumes where it stopped, without losing or double-counting rows.
Results that depend only on the data (per-patient sums, per-key winners, the
lateness rule) are computed from event fields such as ``received_at``, never
from processing time, so they do not depend on how rows fall into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.functions.columns import VITALS, nan_to_null, utc_hour_start
from vitalspark.operators import naive_bayes
from vitalspark.operators.vitals import Scaler
from vitalspark.sources import sheets
from vitalspark.streaming.keyed_log import KeyedLog

LATE_AFTER_SECONDS = 24 * 3600
HOUR_SECONDS = 3600

# Stored layouts of the stream tables, so a table no batch has written yet reads as empty.
SUMS_SCHEMA = ", ".join(["No bigint", "n_readings bigint"] + [f"n_{v} bigint, sum_{v} double" for v in VITALS])
UPSERT_SCHEMA = ", ".join(["No bigint", "taken_at timestamp"] + [f"{v} double" for v in VITALS]
                          + ["received_at timestamp", "n_versions bigint"])
HOURLY_SCHEMA = "hour timestamp, No bigint, n_readings bigint, n_T bigint, sum_T double, n_P bigint, sum_P double"
LATE_SCHEMA = "No bigint, taken_at timestamp, received_at timestamp, delay_minutes bigint"
LABELS_SCHEMA = "No bigint, Target int"
INTAKE_SCHEMA = ", ".join(["workbook string", "row_num int", "No bigint"] + [f"{v} double" for v in VITALS])


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _cumulative_sums(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Streaming state: reading count and per-measurement value count and sum per key."""
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    for v in VITALS:
        x = nan_to_null(F.col(v))
        aggs += [F.count(x).alias(f"n_{v}"), F.sum(x).alias(f"sum_{v}")]
    return readings.groupBy(*keys).agg(*aggs)


def _means(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(*keys, "n_readings",
                       *[(F.col(f"sum_{v}") / F.col(f"n_{v}")).alias(v) for v in VITALS])


def _start(frame: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
           mode: str = "update") -> StreamingQuery:
    return (frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(availableNow=True).start())


# -- per-patient means -------------------------------------------------------------

def start_patient_means(readings: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Maintain per-patient counts and sums; late rows count like any other."""
    log = KeyedLog(table, ["No"])
    sums = _cumulative_sums(readings.where(F.col("No").isNotNull()), ["No"])
    return _start(sums, log.upsert, checkpoint)


def read_patient_means(spark: SparkSession, table: str) -> DataFrame:
    return _means(KeyedLog(table, ["No"]).read(spark, _schema(spark, SUMS_SCHEMA)), ["No"])


# -- latest version per (patient, chart time) ------------------------------------------

def _winners(versions: DataFrame) -> DataFrame:
    """For each (No, taken_at), the version with the greatest received_at and how many versions there were in all."""
    return versions.groupBy("No", "taken_at").agg(
        F.max_by(F.struct(*VITALS, "received_at"), "received_at").alias("w"), F.sum("n_versions").alias("n_versions")).select(
        "No", "taken_at", *[F.col(f"w.{v}").alias(v) for v in VITALS], F.col("w.received_at").alias("received_at"), "n_versions")


def start_vitals_upsert(readings: DataFrame, table: str, checkpoint: str, quarantine: str,
                        quarantine_checkpoint: str) -> list[StreamingQuery]:
    """Keep one row per (No, taken_at): the version with the greatest received_at wins.

    Each batch writes its own winners and counts, which are merged when the table is read. So no state grows
    with the readings of all time.
    """
    log = KeyedLog(table, ["No", "taken_at"])
    cleaned = readings.where(F.col("No").isNotNull()).select(
        "No", "taken_at", *[nan_to_null(F.col(v)).alias(v) for v in VITALS], "received_at", F.lit(1).cast("long").alias("n_versions"))
    main = _start(cleaned, lambda batch, batch_id: log.upsert(_winners(batch), batch_id), checkpoint, mode="append")
    aside = (readings.where(F.col("No").isNull()).writeStream.format("parquet")
             .option("path", quarantine).option("checkpointLocation", quarantine_checkpoint)
             .trigger(availableNow=True).start())
    return [main, aside]


def read_vitals_upsert(spark: SparkSession, table: str) -> DataFrame:
    return _winners(KeyedLog(table, ["No", "taken_at"]).versions(spark, _schema(spark, UPSERT_SCHEMA)))


# -- hourly ward summary -------------------------------------------------------------------

def start_hourly(readings: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Hourly counts and sums by chart hour, with a 24-hour allowance after the hour closes.

    A reading counts only when it arrives at most 24 hours after its hour ends;
    the rule is applied to ``received_at`` so it is the same however rows are
    batched. Each batch writes its own counts and sums, which add up when the
    table is read, so no state is kept for hours that can still change.
    """
    log = KeyedLog(table, ["hour", "No"])
    hour = utc_hour_start(F.col("taken_at"))
    deadline = F.unix_micros(hour) + F.lit((HOUR_SECONDS + LATE_AFTER_SECONDS) * 1_000_000)
    counted = (readings.where(F.col("No").isNotNull())
               .withColumn("hour", hour)
               .where(F.unix_micros(F.col("received_at")) <= deadline))

    def add(batch: DataFrame, batch_id: int) -> None:
        log.upsert(batch.groupBy("hour", "No").agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(nan_to_null(F.col("T"))).alias("n_T"), F.sum(nan_to_null(F.col("T"))).alias("sum_T"),
            F.count(nan_to_null(F.col("P"))).alias("n_P"), F.sum(nan_to_null(F.col("P"))).alias("sum_P")), batch_id)

    return _start(counted, add, checkpoint, mode="append")


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    sums = ("n_readings", "n_T", "sum_T", "n_P", "sum_P")
    per_patient = (KeyedLog(table, ["hour", "No"]).versions(spark, _schema(spark, HOURLY_SCHEMA))
                   .groupBy("hour", "No").agg(*[F.sum(c).alias(c) for c in sums]))
    return (per_patient.groupBy("hour")
            .agg(F.sum("n_readings").alias("n_readings"), F.count(F.lit(1)).alias("n_patients"),
                 (F.sum("sum_T") / F.sum("n_T")).alias("mean_T"), (F.sum("sum_P") / F.sum("n_P")).alias("mean_P")))


# -- late readings ---------------------------------------------------------------------------

def start_late_readings(readings: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append readings that arrive more than 24 hours after charting to a quarantine table."""
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("taken_at"))
    late = (readings.where(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000))
            .select("No", "taken_at", "received_at",
                    F.floor(delay / F.lit(60_000_000)).cast("long").alias("delay_minutes")))
    return (late.writeStream.format("parquet").option("path", table)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_late_readings(spark: SparkSession, table: str) -> DataFrame:
    """The late-reading quarantine written by :func:`start_late_readings`."""
    return spark.read.schema(LATE_SCHEMA).parquet(table)


# -- roster rescoring ---------------------------------------------------------------------------

def start_roster_scoring(readings: DataFrame, roster_features: DataFrame, model: DataFrame,
                         scaler: Scaler, features, table: str, checkpoint: str) -> StreamingQuery:
    """Relabel roster patients whenever new readings of theirs arrive.

    ``roster_features`` holds each roster patient's encoded attributes (static),
    ``model`` a fitted naive Bayes model table and ``scaler`` the cohort scaler.
    After each micro-batch the patients it touched are rescored from their
    cumulative means and upserted by No.
    """
    log = KeyedLog(table, ["No"])
    sums = _cumulative_sums(readings.join(roster_features.select("No"), "No", "left_semi"), ["No"])

    def rescore(batch: DataFrame, batch_id: int) -> None:
        means = scaler.transform(_means(batch, ["No"]).select("No", *VITALS))
        rows = roster_features.join(means, "No")
        labels = naive_bayes.predict(rows, model, features, output="Target").select("No", "Target")
        log.upsert(labels, batch_id)

    return _start(sums, rescore, checkpoint)


def read_roster_scores(spark: SparkSession, table: str) -> DataFrame:
    return KeyedLog(table, ["No"]).read(spark, _schema(spark, LABELS_SCHEMA))


# -- workbook intake ---------------------------------------------------------------------------

def start_workbook_intake(sheet_rows: DataFrame, table: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Type TPR rows of workbooks as they land; rejected rows go to a quarantine log.

    Both outputs are keyed by (workbook, row_num), so a workbook delivered again
    replaces its own rows instead of adding copies.
    """
    typed_log = KeyedLog(table, ["workbook", "row_num"])
    reject_log = KeyedLog(quarantine, ["workbook", "sheet", "row_num"])

    def land(batch: DataFrame, batch_id: int) -> None:
        result = sheets.ingest_tpr(batch)
        typed_log.upsert(result.accepted, batch_id)
        reject_log.upsert(result.rejected, batch_id)

    return _start(sheet_rows, land, checkpoint, mode="append")


def read_workbook_intake(spark: SparkSession, table: str) -> DataFrame:
    return KeyedLog(table, ["workbook", "row_num"]).read(spark, _schema(spark, INTAKE_SCHEMA))
