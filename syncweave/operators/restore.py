"""The tables of one replica as they stood at a past moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import specs
from ..functions.images import JSON_OPTIONS, is_json_object, typed_row
from ..functions.names import rank_of
from .changes import distinct_changes
from .worklists import KEY, with_outcomes

Replicas = Sequence[tuple[str, int]]


def writes_reaching(replica: str, change_log: DataFrame, conflicts: DataFrame, replicas: Replicas) -> DataFrame:
    """Every write to the synced tables that reached a replica: its own, those
    replicated to it and resolutions.  ``place`` orders them."""
    def placed(df: DataFrame, time: str, row_id: str, resolution: bool, op, writer, image) -> DataFrame:
        place = F.struct(F.col(time).alias("at"), F.lit(resolution).alias("resolution"),
                         rank_of(F.lower("source_db"), replicas).alias("rank"), F.col(row_id).alias("id"))
        return df.filter(F.col(time).isNotNull() & F.col("table_name").isin(list(specs.SYNCED_NAMES))).select(
            *KEY, place.alias("place"), op.alias("op"), writer.alias("writer"), image.alias("image"))

    changes = distinct_changes(change_log)
    logged = F.col("op_type"), F.upper("source_db"), F.col("row_data")
    own = changes.filter((F.col("source_db") == replica) & F.col("op_type").isin("I", "U", "D"))
    arrived = with_outcomes(changes.filter(F.col("source_db") != replica), conflicts, replicas).filter(
        (F.col("target_db") == replica) & (F.col("outcome") == "applied"))
    winner = F.upper(F.trim("winner_db"))
    resolved = placed(
        conflicts.filter(F.col("status") == "RESOLVED"), "resolved_at", "conflict_id", True,
        F.when(winner == "CUSTOM", "custom").otherwise("U"), winner,
        F.when(winner == F.upper("source_db"), F.col("source_row_data")).otherwise(F.col("target_row_data")))
    return placed(own, "created_at", "change_id", False, *logged).unionByName(
        placed(arrived, "processed_at", "change_id", False, *logged)).unionByName(resolved)


def restore_as_of(replica: str, at, change_log: DataFrame, conflicts: DataFrame, snapshots: dict[str, DataFrame],
                  replicas: Replicas) -> dict[str, DataFrame]:
    """Per synced table, each key that the replica held at ``at``, with ``state`` and the ``row``.

    The last write up to then decides.  A key is unknown, and its row null, if that
    write left no readable image (as after a custom resolution), or if the first
    write known of it came later and was no insert.  A key never written since
    logging began keeps its current row.
    """
    moment = F.lit(at).cast("timestamp")
    place = F.col("place")
    by_then = place["at"] <= moment
    writes = writes_reaching(replica, change_log, conflicts, replicas).groupBy(*KEY).agg(
        F.max_by(F.struct("op", "writer", "image", "place.at"), F.when(by_then, place)).alias("last"),
        F.min_by("op", F.when(~by_then, place)).alias("next_op"))
    last = F.col("last")
    from_log = (
        F.when(last["op"] == "D", "absent")
        .when((last["op"] == "custom") | ~F.coalesce(is_json_object(last["image"]), F.lit(False)), "unknown")
        .otherwise("held")
    )
    state = (
        F.when(last.isNotNull(), from_log)
        .when(F.col("next_op").isNotNull(), F.when(F.col("next_op") == "I", "absent").otherwise("unknown"))
        .when(F.col("now.created_at") <= moment, "held").otherwise("absent")
    )
    restored = {}
    for spec in specs.SYNCED:
        now = snapshots[spec.name].filter(F.col("replica") == replica).select(
            F.col(spec.key).alias("pk_value"), F.struct(*spec.column_names).alias("now"))
        image = typed_row(last["image"], spec)
        stamped = {spec.key: F.col("pk_value"), "updated_at": last["at"], "updated_by_db": last["writer"]}
        written = F.struct(*[stamped.get(c, image[c]).alias(c) for c in spec.column_names])
        restored[spec.name] = writes.filter(F.col("table_name") == spec.name).drop("table_name").join(
            now, "pk_value", "full").withColumn("state", state).filter("state != 'absent'").select(
            "pk_value", "state", F.when(F.col("state") == "held", F.when(last.isNotNull(), written).otherwise(F.col("now")))
            .alias("row"))
    return restored


def restored_rows(restored: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Restored keys with the values beside the key as JSON."""
    values = F.to_json(F.struct(*[F.col(f"row.{c}") for c in spec.value_names]), JSON_OPTIONS)
    return restored.select(F.lit(spec.name).alias("table_name"), "pk_value", "state",
                           F.when(F.col("state") == "held", values).alias("row_data"))
