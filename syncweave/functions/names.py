"""Replica names: canonical form, aliases and tags.

Replicas are named in lower case (``mysql``); the writer column and conflict
records carry upper-case tags (``MYSQL``).  User input may use any case,
padding, or the aliases ``pg`` and ``sqlserver``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import specs

# The replicas table is tiny and does not grow with the data; refuse anything
# that looks like it was pointed at a data table by mistake.
MAX_REPLICAS = 1000


def resolve_name(name: str, replicas: Sequence[str] = specs.DEFAULT_REPLICAS) -> str:
    """Canonical replica for a user-supplied name; raises on an unknown one."""
    raw = (name or "").strip().lower()
    raw = specs.REPLICA_ALIASES.get(raw, raw)
    if raw not in replicas:
        raise ValueError(f"unknown replica: {name!r}")
    return raw


def canonical_replica(col: Column, replicas: Sequence[str] = specs.DEFAULT_REPLICAS) -> Column:
    """Column expression: the canonical replica name, or null when it names none."""
    raw = F.lower(F.trim(col))
    for alias, target in specs.REPLICA_ALIASES.items():
        raw = F.when(raw == F.lit(alias), F.lit(target)).otherwise(raw)
    return F.when(raw.isin(list(replicas)), raw)


def replica_list(replicas: DataFrame) -> list[tuple[str, int]]:
    """``(replica, rank)`` pairs in rank order, read from the small replicas table."""
    rows = replicas.orderBy("rank", "replica").limit(MAX_REPLICAS + 1).collect()
    if len(rows) > MAX_REPLICAS:
        raise ValueError("replicas table is larger than a replica list can be")
    return [(r["replica"], int(r["rank"])) for r in rows]


def names_of(replicas: Sequence[tuple[str, int]]) -> list[str]:
    return [name for name, _ in replicas]


def rank_of(col: Column, replicas: Sequence[tuple[str, int]]) -> Column:
    """Rank of a replica name as a literal lookup (null when unknown)."""
    expr = F.lit(None).cast("int")
    for name, rank in reversed(list(replicas)):
        expr = F.when(col == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def replica_array(replicas: Sequence[tuple[str, int]]) -> Column:
    """The replica names in rank order as a literal array."""
    return F.array(*[F.lit(name) for name, _ in replicas])
