"""Quality rules per document, with a verdict on each host.

A host that publishes mostly rejected text is not worth keeping the rest of,
but a host with three documents proves little.  So the share of failing
documents is shrunk towards the corpus: hosts are treated as draws from a beta
distribution fitted to all hosts, and a host is judged by its posterior mean.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import let, stored, words

NOT_SYMBOLS = "[^#*$%&|<>]+"

# Host tables of at most this many rows are sent to every task; a verdict row
# is under 100 bytes.  Larger ones are joined by shuffling.
BROADCAST_HOSTS = 100_000


@dataclass(frozen=True)
class QualityRules:
    """Limits: fewest words, greatest percentage of repeated words, and the
    failure rate from which on a whole host is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5


def _repeat_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    Each window becomes one long: the position in as many low bits as the text
    needs, the hash above it.  After sorting these, only windows whose
    neighbour has the same upper bits can be repeated.  Those few are compared
    by their whole hash, and their union is measured in order of position:
    n log n for a text of n words.
    """

    def twins(s: Column, same: Callable[[Column, Column], Column]) -> Column:
        """The elements of a sorted array that are the same as a neighbour."""
        near = lambda x, k: F.coalesce(same(x, F.get(s, k)), F.lit(False))
        return F.filter(s, lambda x, k: near(x, k - 1) | near(x, k + 1))

    def covered(hashes: Column, bits: Column) -> Column:
        packed = F.sort_array(
            F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))
        )

        def starts(s: Column) -> Column:
            upper = lambda x: F.call_function("shiftright", x, bits)
            position = lambda x: (x - F.call_function("shiftleft", upper(x), bits)).cast("int")
            maybe = F.transform(
                twins(s, lambda x, y: upper(x) == upper(y)),
                lambda x: let(position(x), lambda i: F.struct(hashes[i].alias("h"), i.alias("i"))),
            )
            sure = let(F.sort_array(maybe), lambda m: twins(m, lambda x, y: x["h"] == y["h"]))
            return F.sort_array(F.transform(sure, lambda x: x["i"]))

        union = F.aggregate(
            let(packed, starts),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, p: F.struct((a["n"] + p + 3 - F.greatest(p, a["end"])).alias("n"), (p + 3).alias("end")),
            lambda a: a["n"],
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(union)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3), lambda i: F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2])
    )
    bits = F.length(F.bin(F.size(tokens).cast("long")))
    return F.when(F.size(tokens) < 3, F.lit(0)).otherwise(let(windows, lambda h: let(bits, lambda b: covered(h, b))))


def measure(text: Column) -> Column:
    """The figures the rules look at, as one struct of longs.

    A null text counts as empty.  Lines are what newlines separate; a line
    repeats when it holds a word and equals an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words(text),
        lambda t: F.struct(
            F.size(t).cast("long").alias("n_words"),
            F.length(F.array_join(t, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(t).cast("long").alias("n_repeat_words"),
        ),
    )


def host_verdicts(scored: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """One row per host: documents, failures, shrunken failure rate, verdict.

    The beta prior comes from the mean and the spread of the hosts' own rates,
    less the spread that chance alone gives hosts of their size.  Documents
    without a host form one group of their own.
    """
    hosts = stored(
        scored.groupBy(F.col(host).alias("_host")).agg(
            F.count(F.lit(1)).alias("host_documents"), F.sum(F.col("base_failed").cast("long")).alias("host_failures")
        ),
        "hosts",
    )
    n, bad = F.col("host_documents"), F.col("host_failures")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(bad).alias("bad"), F.count(F.lit(1)).alias("hosts")).first()
    if not total["n"]:
        return hosts.withColumns({"host_failure_rate": F.lit(None).cast("double"), "host_rejected": F.lit(False)})
    mean = total["bad"] / total["n"]
    chance = mean * (1 - mean)
    spread = hosts.agg(F.sum(n * (bad / n - F.lit(mean)) ** 2).alias("v")).first()["v"]
    excess = (spread - (total["hosts"] - 1) * chance) / total["n"]
    # Pseudo-documents that the prior is worth: few where hosts truly differ.
    strength = min(max(chance / excess - 1, 1.0), 1e6) if excess > 0 else 1e6
    rate = (bad + F.lit(mean * strength)) / (n + F.lit(strength))
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > F.lit(rules.max_host_failure_rate)}
    )


def judge(docs: DataFrame, text: str = "text", host: str = "source", rules: QualityRules | None = None,
          keep_text: bool = True) -> DataFrame:
    """Every row of ``docs`` with its figures, ``base_failed`` and ``kept``.

    A document is kept when it passes the base rules and its host is not
    rejected.  Rows are neither joined nor grouped by an id, so repeated rows
    and null ids pass through one by one.  Existing columns that have the name
    of a result column are replaced.  An empty table gives an empty result.
    """
    rules = rules or QualityRules()
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    made = [*figures, "base_failed", "kept", "_host", "host_documents", "host_failures", "host_failure_rate",
            "host_rejected", "_m"]
    own = [c for c in docs.columns if c not in made and (keep_text or c != text)]
    scored = docs.withColumn("_m", measure(F.col(text))).select(*own, *[F.col(f"_m.{c}").alias(c) for c in figures])
    if not keep_text:
        scored = stored(scored, "quality")
    # Texts are not copied: with them, hosts are judged in a first pass over the
    # documents, and the figures are worked out again in a second.
    scored = scored.withColumn(
        "base_failed",
        (F.col("n_words") < rules.min_words)
        | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")),
    )
    verdicts = host_verdicts(scored, host, rules).select("_host", "host_failure_rate", "host_rejected")
    if verdicts.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS:
        verdicts = F.broadcast(verdicts)
    return scored.join(verdicts, scored[host].eqNullSafe(verdicts["_host"]), "left").select(
        *own, *figures, "base_failed", (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"),
        "host_failure_rate",
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", rules: QualityRules | None = None) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns unchanged."""
    whole = docs.select(F.struct("*").alias("_doc"), F.col(text).alias("text"), F.col(host).alias("source"))
    judged = judge(whole, "text", "source", rules)
    return judged.filter("kept").select("_doc.*")
