"""Carrying logged deletions out at every replica."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import specs
from ..functions.images import effective_version, encode, typed_row
from ..functions.names import names_of, rank_of, replica_array
from .replicate import decode_changes, segment

Replicas = Sequence[tuple[str, int]]


def last_deletions(change_log: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Deletions that are their source's last change to the key."""
    deleted = F.col("op_type") == "D"
    last = F.struct("change_id", "op_type", "pk_value", effective_version(F.col("row_version")).alias("version"),
                    F.when(deleted, encode(spec)).alias("source_row_data"))
    return decode_changes(change_log, spec).groupBy("source_db", F.col(spec.key).alias("key")).agg(
        F.max(last).alias("l")).select("source_db", "key", "l.*").filter(deleted).drop("op_type")


def judge_deletes(change_log: DataFrame, snapshots: dict[str, DataFrame], replicas: Replicas, materialize) -> dict[str, DataFrame]:
    """Per synced table, what becomes of each deletion at every replica, its source
    included, as a later update from elsewhere may have brought the row back there.

    ``outcome`` is absent (no such row), conflict (another writer left a greater
    version), blocked (a row that stays refers to it) or deleted.  Children are judged
    before their parents, so a parent goes along with its last child.
    ``materialize(df, name)`` stores each table's outcomes, which the parents read.
    """
    judged: dict[str, DataFrame] = {}
    for spec in reversed(specs.SYNCED):
        at_replica = ["target_db", "key"]
        last = last_deletions(change_log, spec)
        keys = last.select("key").distinct()
        held = snapshots[spec.name].filter(F.col("replica").isin(names_of(replicas))).select(
            F.col("replica").alias("target_db"), F.col(spec.key).alias("key"),
            effective_version(F.col("row_version")).alias("held_version"), F.upper("updated_by_db").alias("writer"),
            encode(spec).alias("target_row_data")).join(keys, "key", "left_semi")
        routed = last.withColumn("target_db", F.explode(replica_array(replicas))).join(held, at_replica, "left")
        referring = [
            snapshots[child.name].select(F.col("replica").alias("target_db"), F.col(fk).alias("key"),
                                         F.col(child.key).alias("child")).join(keys, "key", "left_semi").join(
                deleted_keys(judged[child.name]).withColumnRenamed("key", "child"), ["target_db", "child"], "left_anti")
            .select(*at_replica)
            for child in specs.SYNCED for fk, parent in child.parents if parent == spec.name]
        referred = F.lit(False)
        if referring:
            routed = routed.join(reduce(DataFrame.unionByName, referring).distinct().withColumn("referred", F.lit(True)),
                                 at_replica, "left")
            referred = F.col("referred").isNotNull()
        outcome = (
            F.when(F.col("target_row_data").isNull(), "absent")
            .when((F.col("held_version") > F.col("version")) & (F.col("writer") != F.upper("source_db")), "conflict")
            .when(referred, "blocked")
            .otherwise("deleted")
        )
        judged[spec.name] = materialize(routed.select(
            "source_db", "change_id", "target_db", F.lit(spec.name).alias("table_name"), "pk_value", outcome.alias("outcome"),
            "key", "version", "source_row_data", "target_row_data"), f"deletions_{spec.snapshot}")
    return judged


def deleted_keys(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("outcome") == "deleted").select("target_db", "key").distinct()


def without_deleted(snapshot: DataFrame, judged: DataFrame, spec: specs.TableSpec) -> DataFrame:
    gone = deleted_keys(judged).select(F.col("target_db").alias("replica"), F.col("key").alias(spec.key))
    return snapshot.join(gone, ["replica", spec.key], "left_anti")


def unrecorded_conflicts(judged: DataFrame, conflicts: DataFrame, spec: specs.TableSpec, replicas: Replicas) -> DataFrame:
    """Deletions in conflict that no stored conflict, open or resolved, has the key,
    source, target and version of."""
    known = conflicts.filter(F.col("table_name") == spec.name).select(
        F.col("pk_value").alias("_pk"), F.lower("source_db").alias("_source"), F.lower("target_db").alias("_target"),
        effective_version(typed_row(F.col("source_row_data"), spec)["row_version"]).alias("_version"))
    same = (F.col("pk_value").eqNullSafe(F.col("_pk")) & (F.col("source_db") == F.col("_source"))
            & (F.col("target_db") == F.col("_target")) & (F.col("version") == F.col("_version")))
    return judged.filter(F.col("outcome") == "conflict").join(known, same, "left_anti").select(
        "*", segment(judged, replicas).alias("seg"), rank_of(F.col("target_db"), replicas).alias("target_rank"))
