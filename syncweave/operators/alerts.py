"""Outbox messages for new and resolved conflicts.

Delivery (mail, API) is not a data job; the jobs append one message row per
conflict and recipient to an outbox table that a sender drains.  Recipients
are a short comma-separated parameter, expanded as a literal array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_COLS = ["conflict_id", "recipient", "subject", "link", "table_name", "pk_value", "source_db", "target_db", "body"]
RESOLVED_COLS = ["conflict_id", "recipient", "subject", "link", "winner_db", "body"]


def parse_recipients(recipients: str | None) -> list[str]:
    """Trimmed, non-empty recipients, each once, in first-seen order."""
    seen: list[str] = []
    for part in (recipients or "").split(","):
        r = part.strip()
        if r and r not in seen:
            seen.append(r)
    return seen


def _link(base_url: str):
    return F.concat(F.lit(base_url.rstrip("/") + "/ui/conflicts/"), F.col("conflict_id").cast("string"))


def conflict_messages(conflicts: DataFrame, recipients: str | None, base_url: str) -> DataFrame:
    """One message per conflict and recipient naming the conflict, table, key, source and target."""
    names = parse_recipients(recipients)
    if not names:
        return conflicts.select(
            F.col("conflict_id"), *[F.lit(None).cast("string").alias(c) for c in ALERT_COLS[1:4]],
            "table_name", "pk_value", "source_db", "target_db", F.lit(None).cast("string").alias("body"),
        ).limit(0)
    return conflicts.select(
        "conflict_id",
        F.explode(F.array(*[F.lit(r) for r in names])).alias("recipient"),
        F.format_string("Replication conflict #%d", F.col("conflict_id")).alias("subject"),
        _link(base_url).alias("link"),
        "table_name", "pk_value", "source_db", "target_db",
        F.format_string(
            "%s could not take over the change that %s made to %s row %s, because its own copy is newer. "
            + "Choose which copy to keep: %s",
            F.col("target_db"), F.col("source_db"), F.col("table_name"), F.col("pk_value"), _link(base_url),
        ).alias("body"),
    )


def conflict_alerts(conflicts: DataFrame, recipients: str | None, base_url: str, since) -> DataFrame:
    """Messages for conflicts created at or after ``since`` (copies included)."""
    new = conflicts.filter(F.col("created_at") >= F.lit(since).cast("timestamp"))
    return conflict_messages(new, recipients, base_url)


def resolution_alerts(conflicts: DataFrame, recipients: str | None, base_url: str, since) -> DataFrame:
    """Messages for conflicts resolved at or after ``since``, naming the winner."""
    names = parse_recipients(recipients)
    done = conflicts.filter((F.col("status") == "RESOLVED") & (F.col("resolved_at") >= F.lit(since).cast("timestamp")))
    if not names:
        return done.select("conflict_id", *[F.lit(None).cast("string").alias(c) for c in RESOLVED_COLS[1:]]).limit(0)
    winner = F.upper(F.col("winner_db"))
    return done.select(
        "conflict_id",
        F.explode(F.array(*[F.lit(r) for r in names])).alias("recipient"),
        F.format_string("Conflict #%d resolved", F.col("conflict_id")).alias("subject"),
        _link(base_url).alias("link"),
        winner.alias("winner_db"),
        F.format_string("All replicas now keep the row chosen for conflict #%d (%s). What was decided: %s",
                        F.col("conflict_id"), winner, _link(base_url)).alias("body"),
    )
