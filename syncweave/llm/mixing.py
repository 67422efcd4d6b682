"""Mixing sources to target weights along a training run.

Each source gets a share of the words by its weight, never more than a few
readings of what it holds.  Within a source, documents stand in the order of a
hash of their id; the words before a document tell how much of the source's
demand is met when it is read.  The source's weight changes linearly during
training, so the integral of that schedule, inverted, turns met demand into the
moment of training at which the document is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import ordered_positions
from .tables import stored, word_count

# Documents of a source are cut into this many ranges of their hash, so that
# the running sum of a source that holds most documents is spread over tasks.
# The ranges follow the hash order: their number changes no result.
RANGE_BITS = 12
# Offset tables of up to this many rows (about 60 bytes each) go to every task.
BROADCAST_RANGES = 200_000


def source_targets(sizes: DataFrame, source: str, max_readings: int = 3, cycle: int = 3) -> DataFrame:
    """Target words per source; ``sizes`` holds one row per source and range.

    Sources in code-point order (null last) weigh 1 to ``cycle``, repeating.
    They share the total by weight; a target above ``max_readings`` times the
    source is cut to that, and the rest is shared again until none is above.
    Each step sends two sums to the driver, whatever the number of sources.
    """
    per_source = sizes.groupBy(F.col(source).alias("_source")).agg(F.sum("_size").alias("source_size"))
    ranked = ordered_positions(per_source, [F.col("_source").asc_nulls_last()], "_rank")
    weight = ((F.col("_rank") - 1) % cycle + 1).cast("double")
    table = stored(ranked.select("_source", "source_size", weight.alias("weight")), "sources")
    total = table.agg(F.sum("source_size").alias("n")).first()["n"] or 0
    cap = F.col("source_size") * F.lit(float(max_readings))
    level = 0.0
    while total:
        full = F.col("weight") * F.lit(level) >= cap
        sums = table.agg(
            F.sum(F.when(full, cap)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        raised = (total - (sums["full"] or 0.0)) / sums["open"] if sums["open"] else level
        if raised <= level:
            break
        level = raised
    return table.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def due(share: Column, start: Column, end: Column) -> Column:
    """When a source has met ``share`` of its demand, as a part of training.

    The weight moves linearly from ``start`` to ``end``, so demand met by time
    t is proportional to start*t + (end - start)*t*t/2; this is its inverse, in
    a form that also holds when both weights are equal.
    """
    return (start + end) * share / (start + F.sqrt(start * start + (end * end - start * start) * share))


def mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
        max_readings: int = 3, keep_text: bool = True) -> DataFrame:
    """Every document with the words taken from it and when they are read.

    Adds ``size`` (words), ``source_size``, ``target``, ``taken`` (words read,
    repeats counted) and ``positions`` (for each reading, the part of training
    after which it starts).  A source's ``taken`` adds up to its target rounded
    down.  All documents are read equally often, but for one more reading of
    those that come first in hash order; the last of these is read in part.
    Sources of weight 1 keep an even pace; heavier ones gain weight to the end.

    Null texts and empty ones have size 0 and no reading.  Null sources form
    one source.  Repeated rows count as separate documents.  Columns of
    ``docs`` named like a result column, in any case, are replaced; all others
    keep their names and values.
    """
    made = {"size", "source_size", "target", "taken", "positions", "weight"}
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in made and (keep_text or c != text)]
    hashed = F.xxhash64(F.col(doc_id), F.lit("mix"))
    # Rows travel as one struct, so that no column of theirs can clash with those made here.
    sized = docs.select(
        F.struct(*own).alias("_doc"), F.col(source).alias("_from"), F.col(doc_id).alias("_id"),
        word_count(F.col(text)).alias("_size"), hashed.alias("_hash"),
        F.shiftright(hashed, 64 - RANGE_BITS).alias("_range"),
    )
    if not keep_text:  # texts are rather read twice than copied
        sized = stored(sized, "sized")
    ranges = stored(sized.groupBy("_from", "_range").agg(F.sum("_size").alias("_size")), "ranges")
    earlier = Window.partitionBy("_from").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        F.col("_from").alias("_source"), F.col("_range").alias("_r"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
    )
    targets = source_targets(ranges, "_from", max_readings)
    # At most 2^RANGE_BITS rows per source.
    frame = offsets.join(targets.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")
    frame = stored(frame, "offsets")
    if frame.count() <= BROADCAST_RANGES:  # so that documents are not shuffled for this join
        frame = F.broadcast(frame)
    within = (
        Window.partitionBy("_from", "_range").orderBy("_hash", "_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = sized.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0))).join(
        frame, F.col("_from").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r"))
    )
    before, size, whole = F.col("_offset") + F.col("_before"), F.col("_size"), F.col("source_size")
    goal = F.floor("target")
    readings = F.when(whole > 0, F.floor(goal / whole)).otherwise(F.lit(0))
    part = F.greatest(F.lit(0), F.least(size, goal - readings * whole - before))
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(max_readings)),
        lambda k: F.when(
            (size > 0) & ((k < readings) | ((k == readings) & (part > 0))),
            due((k * whole + before) / F.col("target"), F.lit(1.0), F.col("weight")),
        ),
    )
    return placed.select(
        "_doc.*", size.alias("size"), "source_size", "target", (readings * size + part).cast("long").alias("taken"),
        F.filter(starts, lambda p: p.isNotNull()).alias("positions"),
    )


def training_order(mixed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents sorted by their first reading; unread ones come last.

    Ties and unread documents stand in the order of a hash of their id, which also
    spreads them over tasks.
    """
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), F.xxhash64(F.col(doc_id), F.lit("order")), doc_id)
