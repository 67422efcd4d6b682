"""Hashes of words and of word sequences, shared by the phrase and set operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
# Marked keys share 64 * 2**SLOT_BITS bits (8 MB).
SLOT_BITS = 20


def mixed(parts: Sequence[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per row of the columns ``parts``; their order counts."""
    out = np.full(len(parts[0]), 0x9E3779B97F4A7C15, np.uint64)
    for part in parts:
        out = (out ^ part) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


class Words:
    """Hashes of a text's words, worked out for all its bytes at once.

    A word is a number whose digits stand for its bytes, modulo 2**64.  All digits
    are first taken by their place in the text, then moved to the word's start.
    Each byte of ``ends`` closes a piece of text and counts as a word with hash 0.
    """

    DIGITS = mixed([np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)])  # A-Z as a-z
    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 1 << 64)

    def __init__(self, breaks: bytes = b" \t\n\v\f\r", ends: bytes = b"") -> None:
        self.powers = self.back = np.ones(1, np.uint64)
        self.ends = np.isin(np.arange(256), list(ends))
        self.inside = ~np.isin(np.arange(256), list(breaks + ends))
        self.digits = self.DIGITS * self.inside

    def of(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        inside, ends = self.inside[raw], self.ends[raw]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts = np.flatnonzero(first | ends)
        if not len(starts):
            return np.empty(0, np.uint64)
        if len(raw) > len(self.powers):
            steps = np.ones((2, 2 * len(raw)), np.uint64)
            steps[:, 1:] = np.array([[self.BASE], [self.INVERSE]], np.uint64)
            self.powers, self.back = np.cumprod(steps, axis=1, dtype=np.uint64)
        digits = self.digits[raw] * self.powers[: len(raw)]
        return mixed([np.add.reduceat(digits, starts) * self.back[starts]]) * ~ends[starts]


def marks(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for each hash in ``column``, in a table of fixed size.  Hashes may
    share a bit, so what passes may be more than the hashes, never less."""
    slot = F.shiftright(F.col(column), 6).bitwiseAND((1 << SLOT_BITS) - 1).alias("slot")
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    found = keys.groupBy(slot).agg(F.bit_or(bit).alias("bits")).toPandas()  # one row per slot at most
    table = np.zeros(1 << SLOT_BITS, np.int64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return table


def marked(table: np.ndarray, key: np.ndarray | int) -> np.ndarray | bool:
    """Whether signed hashes are marked."""
    return (table[(key >> 6) & ((1 << SLOT_BITS) - 1)] >> (key & 63) & 1) != 0
