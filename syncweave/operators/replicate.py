"""Replicating a batch of changes to the other replicas.

Rule for one change against one target row (versions compare with a missing
or zero version counted as 1, writers compare in upper case):

* target absent: ``insert`` for ``I``/``U``, else ``skip``;
* target version greater and target writer not the source: ``conflict``,
  target untouched;
* otherwise ``update`` for ``I``/``U`` (whole row replaced), else ``skip``.

A batch is ordered by (source rank, change_id) and every change sees the
effects of the earlier ones, so compacting to the latest change per key first
would lose conflicts.  Per target and key the batch splits into one segment
per source.  Inside a segment, once a change is accepted the source is the
writer and every later change is accepted too, so

    conflict(i) = target present and writer != source
                  and max(version of I/U changes 1..i) < target version

with ``target`` the row before the segment.  Segments follow each other in
source rank order, and there are at most as many as replicas.

Scale: a single hot key may carry a large share of all changes.  The running
maximum is therefore a two-level prefix scan: changes are cut into chunks of
``CHUNK`` consecutive change ids, chunks are aggregated (partial aggregation,
no skew), a prefix over the small chunk table gives each chunk its starting
maximum, and the final window runs inside ``(target, key, source, chunk)``,
which never holds more than ``CHUNK`` rows.  The state before each segment is
folded over at most ``len(replicas)`` segment summaries per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import specs
from ..functions.images import JSON_OPTIONS, decode, effective_version, encode, is_json_object, text_fields
from ..functions.names import names_of, rank_of
from ..functions.sequence import ids_above
from .changes import distinct_changes, route
from .migrate import upsert

CHUNK = 1 << 16

OUTCOME_COLS = ["source_db", "change_id", "target_db", "table_name", "pk_value", "action"]
META_NAMES = tuple(c.name for c in specs.META)
JSON_READ = {"timestampFormat": JSON_OPTIONS["timestampFormat"]}


def decode_changes(changes: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Changes of one synced table with the image decoded into typed columns.

    ``key`` is the image's key unless missing or empty, then ``pk_value``;
    ``updated_by_db`` is the source's tag; ``bad`` marks an image that is not
    a JSON object or has a present field that cannot be read as its type.
    """
    rows = changes.filter(F.col("table_name") == spec.name).withColumn(
        "_raw", text_fields(F.col("row_data"), spec)).withColumn("_object", is_json_object(F.col("row_data")))
    d = decode(F.col("row_data"), spec, F.col("_raw"))
    d["_object"] = F.col("_object")
    key = F.coalesce(F.nullif(d[spec.key], F.lit("")), F.col("pk_value"))
    typed = [
        (key if c.name == spec.key else F.upper(F.col("source_db")) if c.name == "updated_by_db" else d[c.name])
        .cast(c.dtype).alias(c.name)
        for c in spec.columns
    ]
    return rows.select(
        *[F.col(c) for c in changes.columns if c not in spec.column_names],
        *typed,
        (~d["_object"] | d["_bad"]).alias("bad"),
    )


def decode_products(change_log: DataFrame) -> DataFrame:
    """Every distinct change to ``products`` as a typed row."""
    s = specs.PRODUCTS
    out = decode_changes(distinct_changes(change_log), s)
    return out.select("source_db", "change_id", "op_type", *s.column_names, "bad")


@dataclass
class BatchResult:
    """Outcome of applying one batch.

    ``outcomes``: one row per change and target with its action.
    ``conflicts``: the conflicting changes with both images as JSON.
    ``states``: the new snapshot of each synced table.
    ``written``: the rows written per table (``replica`` plus columns).
    """

    outcomes: DataFrame
    conflicts: DataFrame
    states: dict[str, DataFrame]
    written: dict[str, DataFrame]


ROW_TYPE = "struct<json:string,created_at:timestamp,updated_at:timestamp,updated_by_db:string,row_version:int>"


def _row(spec: specs.TableSpec) -> Column:
    """A row inside the apply plan: canonical JSON of every column plus the
    metadata fields that replication restamps, typed."""
    return F.struct(
        encode(spec).alias("json"), F.col("created_at").alias("created_at"), F.col("updated_at").alias("updated_at"),
        F.col("updated_by_db").alias("updated_by_db"), F.col("row_version").cast("int").alias("row_version"),
    )


def _render(row: Column, spec: specs.TableSpec) -> dict[str, Column]:
    """Typed columns of a plan row: business columns from its JSON, metadata
    from its own fields."""
    parsed = F.from_json(row["json"], spec.row_type(), JSON_READ)
    return {c: (row[c] if c in META_NAMES else parsed[c]).cast(spec.column(c).dtype) for c in spec.column_names}


def _fold_segments(per_key: DataFrame, now) -> DataFrame:
    """Fold each key's segments in source order (at most one per replica),
    keeping the target row before each segment and the row after the last."""
    pre_type = f"struct<seg:bigint,present:boolean,ver:int,writer:string,row:{ROW_TYPE}>"
    acc_type = f"struct<present:boolean,ver:int,writer:string,row:{ROW_TYPE},kind:string,pre:array<{pre_type}>>"
    ts_now = F.lit(now).cast("timestamp")
    s0 = F.col("s0")
    zero = F.struct(
        s0.isNotNull().alias("present"), effective_version(s0["row_version"]).cast("int").alias("ver"),
        F.upper(s0["updated_by_db"]).alias("writer"), s0.alias("row"), F.lit(None).cast("string").alias("kind"),
        F.array().cast(f"array<{pre_type}>").alias("pre"),
    ).cast(acc_type)

    def step(acc: Column, seg: Column) -> Column:
        tag = F.upper(seg["source_db"])
        accepted = (seg["n_iu"] > 0) & (~acc["present"] | (acc["writer"] == tag) | (seg["max_ver"] >= acc["ver"]))
        inserted = ~acc["present"] & (seg["n_iu"] == 1)
        last, cur = seg["last"], acc["row"]
        new_row = F.struct(
            last["json"].alias("json"),
            F.coalesce(last["created_at"], cur["created_at"], ts_now).alias("created_at"),
            F.when(inserted, F.coalesce(last["updated_at"], ts_now)).otherwise(ts_now).alias("updated_at"),
            tag.alias("updated_by_db"),
            F.coalesce(last["row_version"], F.lit(1)).alias("row_version"),
        )
        before = F.struct(seg["seg"].alias("seg"), acc["present"].alias("present"), acc["ver"].alias("ver"),
                          acc["writer"].alias("writer"), cur.alias("row"))
        return F.struct(
            (acc["present"] | accepted).alias("present"),
            F.when(accepted, effective_version(last["row_version"])).otherwise(acc["ver"]).cast("int").alias("ver"),
            F.when(accepted, tag).otherwise(acc["writer"]).alias("writer"),
            F.when(accepted, new_row).otherwise(cur).alias("row"),
            F.when(accepted, F.when(inserted, "insert").otherwise("update")).otherwise(acc["kind"]).alias("kind"),
            F.concat(acc["pre"], F.array(before)).alias("pre"),
        ).cast(acc_type)

    folded = per_key.select("table_name", "target_db", "key", F.aggregate("segs", zero, step).alias("st"))
    return folded.select(
        "table_name", "target_db", "key", F.col("st.pre").alias("pre"), F.col("st.row").alias("final_row"),
        F.col("st.kind").alias("final_kind"),
    )


def _same(df: DataFrame, name: str) -> DataFrame:
    return df


def segment(batch: DataFrame, replicas: Sequence[tuple[str, int]]) -> Column:
    """Place of a change's source in its pass, counted over all passes: changes are
    applied in order of (segment, change_id).  Null for an unknown source."""
    ordered = names_of(sorted(replicas, key=lambda r: r[1]))
    place = rank_of(F.col("source_db"), [(name, i) for i, name in enumerate(ordered)])
    return (F.col("pass").cast("long") * len(ordered) if "pass" in batch.columns else F.lit(0).cast("long")) + place


def _decoded_batch(batch: DataFrame, replicas: Sequence[tuple[str, int]]) -> DataFrame:
    parts = []
    pass_col = F.col("pass") if "pass" in batch.columns else F.lit(0)
    for spec in specs.SYNCED:
        d = decode_changes(batch, spec)
        parts.append(d.select(
            "source_db", "change_id", "table_name", "pk_value", "op_type", F.col(spec.key).alias("key"), "bad",
            _row(spec).alias("image"), pass_col.cast("int").alias("pass"), segment(batch, replicas).alias("seg"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("src_rank", rank_of(F.col("source_db"), replicas))


def _current_rows(snapshots: dict[str, DataFrame], names: list[str], touched: DataFrame) -> DataFrame:
    """The current rows of the keys a batch touches (only those are encoded)."""
    parts = []
    for spec in specs.SYNCED:
        keys = touched.filter(F.col("table_name") == spec.name).select(F.col("key").alias(spec.key)).distinct()
        rows = snapshots[spec.name].filter(F.col("replica").isin(names)).join(keys, spec.key, "left_semi")
        parts.append(rows.select(
            F.lit(spec.name).alias("table_name"), F.col("replica").alias("target_db"), F.col(spec.key).alias("key"),
            _row(spec).alias("s0"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_batch(batch: DataFrame, snapshots: dict[str, DataFrame], replicas: Sequence[tuple[str, int]], now,
                blocked: DataFrame | None = None, materialize=_same, only: DataFrame | None = None) -> BatchResult:
    """Apply a batch of distinct changes to every other replica, in order of
    source rank and change_id.

    ``blocked`` optionally names ``(source_db, change_id, target_db, kind)``
    that fail at a target; they are removed before the ordering rule, so they
    never count as accepted.  ``materialize(df, name)`` may store the judged
    changes and the folded keys once so that every output reads them.
    ``only`` optionally restricts routing to the given
    ``(source_db, change_id, target_db)``, as when retrying failed targets.
    """
    names = names_of(replicas)

    def routed_to(df: DataFrame) -> DataFrame:
        r = route(df, replicas)
        return r if only is None else r.join(only.select("source_db", "change_id", "target_db"),
                                             ["source_db", "change_id", "target_db"], "left_semi")

    unsynced = batch.filter(~F.col("table_name").isin(list(specs.SYNCED_NAMES)))
    ignored = routed_to(unsynced).select(
        *OUTCOME_COLS[:3], "table_name", "pk_value", F.lit("ignored").alias("action"),
        F.lit(None).cast("string").alias("kind"), "target_rank",
        F.coalesce(rank_of(F.col("source_db"), replicas), F.lit(len(replicas))).alias("src_rank"),
        (F.col("pass") if "pass" in batch.columns else F.lit(0)).cast("int").alias("pass"),
    )
    ch = materialize(_decoded_batch(batch, replicas), "decoded")
    unreadable = ch.filter(F.col("bad") | F.col("src_rank").isNull())
    routed = routed_to(ch.filter(~F.col("bad") & F.col("src_rank").isNotNull()))
    failed_parts = [
        routed_to(unreadable).select(
            *OUTCOME_COLS[:3], "table_name", "pk_value", F.lit("failed").alias("action"),
            F.when(F.col("src_rank").isNull(), "unknown source").otherwise("image").alias("kind"),
            "target_rank", F.coalesce(F.col("src_rank"), F.lit(len(replicas))).alias("src_rank"), "pass",
        )
    ]
    if blocked is not None:
        keys = ["source_db", "change_id", "target_db"]
        b = blocked.select(*keys, "kind")
        failed_parts.append(routed.join(b, keys).select(
            *OUTCOME_COLS[:3], "table_name", "pk_value", F.lit("failed").alias("action"), "kind", "target_rank",
            "src_rank", "pass",
        ))
        routed = routed.join(b, keys, "left_anti")

    routed = routed.select(
        "source_db", "change_id", "table_name", "pk_value", "op_type", "target_db", "target_rank", "src_rank", "seg",
        "pass", "key",
        F.col("op_type").isin("I", "U").alias("is_iu"), effective_version(F.col("image.row_version")).alias("ver"),
        "image", F.floor(F.col("change_id") / CHUNK).alias("chunk"),
    )
    seg_keys = ["table_name", "target_db", "key", "seg"]
    chunks = routed.groupBy(*seg_keys, "source_db", "chunk").agg(
        F.max(F.when(F.col("is_iu"), F.col("ver"))).alias("c_max"),
        F.count_if(F.col("is_iu")).alias("c_n"),
        F.max_by(F.col("image"), F.when(F.col("is_iu"), F.col("change_id"))).alias("c_last"),
        F.max(F.when(F.col("is_iu"), F.col("change_id"))).alias("c_last_id"),
    )
    w_chunk = Window.partitionBy(*seg_keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        "*", F.max("c_max").over(w_chunk).alias("prior_max"),
        F.coalesce(F.sum("c_n").over(w_chunk), F.lit(0)).alias("prior_n"),
    )
    segs = chunks.groupBy(*seg_keys, "source_db").agg(
        F.max("c_max").alias("max_ver"), F.sum("c_n").alias("n_iu"),
        F.max_by(F.col("c_last"), F.col("c_last_id")).alias("last"),
    )
    per_key = segs.groupBy("table_name", "target_db", "key").agg(
        F.sort_array(F.collect_list(F.struct("seg", "source_db", "max_ver", "n_iu", "last"))).alias("segs")
    )
    current = _current_rows(snapshots, names, ch.filter(~F.col("bad")).select("table_name", "key"))
    folded = materialize(
        _fold_segments(per_key.join(current, ["table_name", "target_db", "key"], "left"), now), "folded"
    )

    pre = folded.select("table_name", "target_db", "key", F.explode("pre").alias("p")).select(
        "table_name", "target_db", "key", F.col("p.seg").alias("seg"),
        F.col("p.present").alias("pre_present"), F.col("p.ver").alias("pre_ver"),
        F.col("p.writer").alias("pre_writer"), F.col("p.row").alias("pre_row"),
    )
    chunk_state = chunks.select(*seg_keys, "chunk", "prior_max", "prior_n").join(pre, seg_keys)
    per_change = routed.join(chunk_state, seg_keys + ["chunk"])
    w_in = Window.partitionBy(*seg_keys, "chunk").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    per_change = per_change.select(
        "*",
        F.max(F.when(F.col("is_iu"), F.col("ver"))).over(w_in).alias("in_max"),
        F.count(F.when(F.col("is_iu"), F.lit(1))).over(w_in).alias("in_n"),
    )
    earlier_max = F.greatest(F.col("prior_max"), F.col("in_max"))
    earlier_n = F.col("prior_n") + F.col("in_n")
    incl_max = F.when(F.col("is_iu"), F.greatest(earlier_max, F.col("ver"))).otherwise(earlier_max)
    pre_ver = F.col("pre_ver")
    action = (
        F.when(~F.col("pre_present"),
               F.when(F.col("is_iu"), F.when(earlier_n == 0, "insert").otherwise("update")).otherwise("skip"))
        .when(F.col("pre_writer") == F.upper(F.col("source_db")), F.when(F.col("is_iu"), "update").otherwise("skip"))
        .when(F.col("is_iu"), F.when(incl_max < pre_ver, "conflict").otherwise("update"))
        .when((earlier_max.isNull() | (earlier_max < pre_ver)) & (F.col("ver") < pre_ver), "conflict")
        .otherwise("skip")
    )
    judged = materialize(
        per_change.select(
            "source_db", "change_id", "table_name", "pk_value", "key", "target_db", "target_rank", "src_rank", "seg",
            "pass", action.alias("action"), "image", "pre_row",
        ),
        "judged",
    )

    outcomes = judged.select(*OUTCOME_COLS, F.lit(None).cast("string").alias("kind"), "target_rank", "src_rank",
                             "pass")
    for part in [ignored] + failed_parts:
        outcomes = outcomes.unionByName(part)

    conflicting = judged.filter(F.col("action") == "conflict")
    conflicts = None
    states, written = {}, {}
    for spec in specs.SYNCED:
        target_image = _render(F.col("pre_row"), spec)
        c = conflicting.filter(F.col("table_name") == spec.name).select(
            "source_db", "change_id", "target_db", "src_rank", "target_rank", "seg", "table_name", "pk_value",
            F.col("image.json").alias("source_row_data"), encode(spec, target_image).alias("target_row_data"),
        )
        conflicts = c if conflicts is None else conflicts.unionByName(c)
        final = _render(F.col("final_row"), spec)
        w = folded.filter((F.col("table_name") == spec.name) & F.col("final_kind").isNotNull()).select(
            F.col("target_db").alias("replica"), *[final[c].alias(c) for c in spec.column_names]
        )
        states[spec.name] = upsert(snapshots[spec.name], w, ["replica", spec.key])
        written[spec.name] = w
    return BatchResult(outcomes, conflicts, states, written)


def detect_conflicts(batch: DataFrame, snapshots: dict[str, DataFrame], replicas: Sequence[tuple[str, int]]
                     ) -> DataFrame:
    """Judge every routed change alone against the target's current row."""
    names = names_of(replicas)
    parts = [
        route(batch.filter(~F.col("table_name").isin(list(specs.SYNCED_NAMES))), replicas)
        .select(*OUTCOME_COLS[:3], "table_name", "pk_value", F.lit("ignored").alias("action"))
    ]
    for s in specs.SYNCED:
        ch = decode_changes(batch, s)
        parts.append(route(ch.filter(F.col("bad")), replicas).select(
            *OUTCOME_COLS[:3], "table_name", "pk_value", F.lit("failed").alias("action")))
        routed = route(ch.filter(~F.col("bad")), replicas)
        tgt = snapshots[s.name].filter(F.col("replica").isin(names)).select(
            F.col("replica").alias("target_db"), F.col(s.key).alias("_k"),
            effective_version(F.col("row_version")).alias("t_ver"), F.upper("updated_by_db").alias("t_writer"),
        )
        j = routed.join(tgt, (routed["target_db"] == tgt["target_db"]) & (routed[s.key] == tgt["_k"]), "left")
        is_iu = F.col("op_type").isin("I", "U")
        ver = effective_version(F.col("row_version"))
        action = (
            F.when(tgt["_k"].isNull(), F.when(is_iu, "insert").otherwise("skip"))
            .when((F.col("t_ver") > ver) & (F.col("t_writer") != F.upper(routed["source_db"])), "conflict")
            .when(is_iu, "update")
            .otherwise("skip")
        )
        parts.append(j.select(routed["source_db"], "change_id", routed["target_db"], "table_name", "pk_value",
                              action.alias("action")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def number_conflicts(conflicts: DataFrame, existing: DataFrame, now) -> DataFrame:
    """New OPEN conflict rows with ids above the largest existing id, in order
    of source rank, change id and target rank."""
    base = existing.agg(F.max("conflict_id").alias("_base")).withColumn("_g", F.lit(1))
    order_bucket = F.struct("seg", F.floor(F.col("change_id") / CHUNK).alias("chunk"))
    numbered = ids_above(
        conflicts.withColumn("_g", F.lit(1)), ["_g"], ["seg", "change_id", "target_rank"], order_bucket,
        base, "_base", "conflict_id",
    )
    return numbered.select(
        "conflict_id", "change_id", "table_name", "pk_value",
        F.upper("source_db").alias("source_db"), F.upper("target_db").alias("target_db"),
        "source_row_data", "target_row_data", F.lit("OPEN").alias("status"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )


def acknowledge(change_log: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """The change log with handled changes processed at ``now``; changes that
    failed at any target stay pending with a reason."""
    per_change = outcomes.groupBy("source_db", "change_id").agg(
        F.max(F.when(F.col("action") == "failed", F.coalesce(F.col("kind"), F.lit("failed")))).alias("_fail"),
        F.count(F.lit(1)).alias("_n"),
    )
    j = distinct_changes(change_log).join(per_change, ["source_db", "change_id"], "left")
    handled = F.col("_n").isNotNull() & F.col("_fail").isNull()
    failed = F.col("_fail").isNotNull()
    return j.select(
        "source_db", "change_id", "table_name", "pk_value", "op_type", "row_data", "created_at",
        F.when(handled, F.lit(1)).when(failed, F.lit(0)).otherwise(F.col("processed")).cast("int").alias("processed"),
        F.when(handled, F.lit(now).cast("timestamp")).when(failed, F.lit(None).cast("timestamp"))
        .otherwise(F.col("processed_at")).alias("processed_at"),
        F.when(failed, F.concat(F.lit("apply failed: "), F.col("_fail")))
        .otherwise(F.col("error")).alias("error"),
    )
