"""A one-change-at-a-time model of replication, used to check the set-based
apply.  It walks the batch in (source rank, change_id) order and applies the
rule to a dictionary of target rows."""

from __future__ import annotations


def eff(v):
    return 1 if not v else v


def apply_sequential(changes, state, replicas, synced):
    """``changes``: dicts with source_db, change_id, table_name, op_type, key,
    version, bad and optionally pass (batches run one after another).  ``state``: {(replica, table, key): (version, writer)}.
    Returns ({(source_db, change_id, target_db): action}, final state)."""
    rank = {r: i for i, r in enumerate(replicas)}
    state = dict(state)
    out = {}

    def order(c):
        return (c.get("pass") or 0, rank.get(c["source_db"], len(replicas)), c["change_id"])

    for c in sorted(changes, key=order):
        for tgt in replicas:
            if tgt == c["source_db"]:
                continue
            k = (c["source_db"], c["change_id"], tgt)
            if c["table_name"] not in synced:
                out[k] = "ignored"
                continue
            if c["bad"]:
                out[k] = "failed"
                continue
            iu = c["op_type"] in ("I", "U")
            cur = state.get((tgt, c["table_name"], c["key"]))
            if cur is None:
                if iu:
                    out[k] = "insert"
                    state[(tgt, c["table_name"], c["key"])] = (c["version"], c["source_db"].upper())
                else:
                    out[k] = "skip"
                continue
            ver, writer = cur
            if eff(ver) > eff(c["version"]) and (writer or "").upper() != c["source_db"].upper():
                out[k] = "conflict"
            elif iu:
                out[k] = "update"
                state[(tgt, c["table_name"], c["key"])] = (c["version"], c["source_db"].upper())
            else:
                out[k] = "skip"
    return out, state
