"""The hospital audit summary kept current while workbook rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.plans import transfusion
from tabulon.streaming.common import latest_state, run_until_caught_up, write_state

PATIENT_KEYS = ["hospital", "patient_id"]


def summary_stream(rows: DataFrame, state_path: str, checkpoint: str) -> None:
    """Per hospital and patient, the running class counts, kept in the state store.

    Keeping patients as keys makes the distinct patient count exact; every
    micro-batch writes the (hospital, patient) rows it changed.
    """
    per_patient = transfusion.audit_rows(rows).groupBy("hospital", "patient_id").agg(
        *transfusion.class_count_aggs())
    writer = per_patient.writeStream.outputMode("update").foreachBatch(write_state(state_path, checkpoint))
    run_until_caught_up(rows.sparkSession, writer, checkpoint)


def summary_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The hospital summary from the latest counts of every (hospital, patient)."""
    state = latest_state(spark, state_path, PATIENT_KEYS)
    counts = [c for c in transfusion.SUMMARY_COLUMNS[1:-1] if not c.startswith("all_")]
    summary = state.groupBy("hospital").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        F.count("patient_id").alias("patients"),
    )
    return transfusion.with_totals(summary).select(*transfusion.SUMMARY_COLUMNS)
