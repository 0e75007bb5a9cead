"""Payment sessions kept current from the stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paylens.plans.sessions import SESSION_GAP_MINUTES, activity_slots, merged_slots, sessions_of
from paylens.session import run_folder
from paylens.sources.star import DEFAULT_YEARS, FACT_COLUMNS
from paylens.streaming.change_log import ChangeLog, drain
from paylens.streaming.jobs import FILES_PER_BATCH, transaction_stream


def stream_payment_sessions(spark: SparkSession, folder: str, out: str, years: Sequence[int] = DEFAULT_YEARS,
                            files_per_batch: int = FILES_PER_BATCH, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each customer's payment attempts in sessions, whatever order they arrive in.

    The stream keeps sums per customer and slot of ``gap_minutes``. A late
    attempt only changes its slot, also when it joins two sessions; sessions
    are put together from the slots when they are read. Repeated rows count
    once: the state holds the rows seen. What a micro-batch adds to the sums is
    stored as it is and added up later, so the sums need no state.
    """
    attempts = transaction_stream(spark, folder, years, files_per_batch=files_per_batch).dropDuplicates(FACT_COLUMNS)
    log = ChangeLog(spark, f"{out}/slots", activity_slots(attempts, gap_minutes).schema, ["customer_id", "slot"], merge=merged_slots())
    slots = drain(attempts, log, lambda batch, number: log.add(activity_slots(batch, gap_minutes), number), f"{out}/checkpoint")
    return sessions_of(slots, gap_minutes)


def run_stream_payment_sessions(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream_payment_sessions(spark, folder, state or run_folder(spark, "stream_payment_sessions"))
