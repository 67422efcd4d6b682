"""Replication passes: apply a batch, then write state, conflicts, the
acknowledged log and alerts.

Each pass writes its outputs as new tables in its own folder and the next
pass reads them back, so replaying a pass never re-applies an acknowledged
change and the plan of pass ``n`` does not carry the lineage of pass ``n-1``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import specs
from ..operators import alerts
from ..operators.changes import distinct_changes, pending_changes
from ..operators.replicate import OUTCOME_COLS, BatchResult, acknowledge, apply_batch, number_conflicts
from ..functions.sequence import BUCKET, number_within
from ..sources.tables import write_table

DEFAULT_BASE_URL = "http://localhost:8000"


@dataclass
class State:
    """Everything a pass reads and writes."""

    snapshots: dict[str, DataFrame]
    change_log: DataFrame
    conflicts: DataFrame


def write_state(state: State, folder: str) -> State:
    """Write a state as tables under ``folder`` and read it back."""
    snaps = {s.name: write_table(state.snapshots[s.name], folder, s.snapshot, ["replica"]) for s in specs.SYNCED}
    return State(snaps, write_table(state.change_log, folder, "change_log"),
                 write_table(state.conflicts, folder, "conflicts"))


def conflict_rows(new: DataFrame) -> DataFrame:
    """New conflicts in the stored conflicts layout (images kept)."""
    return new.select(
        "conflict_id", "table_name", "pk_value", "source_db", "target_db", "source_row_data", "target_row_data",
        "status", "created_at", F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolved_by"), F.lit(None).cast("string").alias("winner_db"),
    )


FULL_PASS = frozenset({"state", "log", "conflicts"})


def run_pass(spark: SparkSession, state: State, batch: DataFrame, replicas: Sequence[tuple[str, int]], now,
             folder: str, recipients: str | None = None, base_url: str = DEFAULT_BASE_URL,
             blocked: DataFrame | None = None, only: DataFrame | None = None,
             writes: frozenset[str] = FULL_PASS, materialize=None) -> tuple[State, DataFrame, DataFrame]:
    """Apply ``batch`` (distinct changes) to ``state`` and write the result.

    ``writes`` names what is stored besides the outcomes: ``state`` (every
    snapshot), ``touched`` (only the rows the pass wrote), ``log`` (the
    acknowledged change log), ``conflicts`` (all conflicts) and
    ``new_conflicts`` (only the appended ones).  Returns the new state (read
    back where written), the outcomes and the new conflicts.  ``materialize``
    overrides how the apply's intermediate tables are stored (for example to
    reuse ones an identical apply already wrote).
    """
    batch = write_table(batch, folder, "batch")
    materialize = materialize or (lambda df, name: write_table(df, folder, name))
    result: BatchResult = apply_batch(batch, state.snapshots, replicas, now, blocked, materialize, only)
    outcomes = write_table(result.outcomes, folder, "outcomes")
    new_conflicts = number_conflicts(result.conflicts, state.conflicts, now)
    if writes & {"conflicts", "new_conflicts"} or recipients:
        new_conflicts = write_table(new_conflicts, folder, "new_conflicts")
    all_conflicts = state.conflicts.unionByName(conflict_rows(new_conflicts))
    acked = acknowledge(state.change_log, outcomes, now)
    snaps = result.states
    if "state" in writes:
        # partitioned by replica, so readers of one replica skip the others' files
        snaps = {s.name: write_table(result.states[s.name], folder, s.snapshot, ["replica"]) for s in specs.SYNCED}
    if "touched" in writes:
        for s in specs.SYNCED:
            write_table(result.written[s.name], folder, f"written_{s.snapshot}")
    if "log" in writes:
        acked = write_table(acked, folder, "change_log")
    if "conflicts" in writes:
        all_conflicts = write_table(all_conflicts, folder, "conflicts")
    if recipients:
        write_table(alerts.conflict_messages(new_conflicts, recipients, base_url), folder, "outbox")
    return State(snaps, acked, all_conflicts), outcomes, new_conflicts


def outcome_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(*OUTCOME_COLS)


def pending_batch(change_log: DataFrame, batch: int = 0) -> DataFrame:
    """Distinct pending changes, cut to the first ``batch`` per source (0 = all)."""
    if batch and batch > 0:
        keys = pending_changes(change_log, batch).select("source_db", "change_id")
        return distinct_changes(change_log.filter(F.col("processed") == 0)).join(keys, ["source_db", "change_id"],
                                                                                  "left_semi")
    return distinct_changes(change_log.filter(F.col("processed") == 0))


def drain_batches(change_log: DataFrame, batch: int) -> DataFrame:
    """The backlog pending now, each change tagged with the pass that takes it:
    pass p takes, per source, positions (p-1)*batch+1 .. p*batch by change_id.
    Running the passes one after another is the same as applying the whole
    backlog once in (pass, source rank, change_id) order, which is how it runs."""
    pend = distinct_changes(change_log.filter(F.col("processed") == 0))
    numbered = number_within(pend, ["source_db"], ["change_id"], F.floor(F.col("change_id") / BUCKET), "_pos")
    return numbered.withColumn("pass", F.ceil(F.col("_pos") / F.lit(max(1, int(batch)))).cast("int")).drop("_pos")
