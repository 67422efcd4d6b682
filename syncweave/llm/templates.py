"""Dropping lines whose template recurs across documents.

Lines are sorted into a tree of fixed depth: the number of words first, then
the leading words, where all numbers count as the same field.  A leaf learns its
templates from its documents.  A word that most of them have at a position
belongs to the main template, which takes every line that agrees with it in most
words.  The other lines are grouped by those of their words that most lines of
the leaf share, as many as must agree; so the rarer words are variable fields, and
a leaf can hold any number of templates.  Words are what spaces separate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import let, stored

# Leaves that may hold a recurring template are sent to every task up to this
# number (16 bytes each); a longer list is joined by shuffling.
BROADCAST_LEAVES = 500_000


@dataclass(frozen=True)
class TemplateRules:
    """A template recurs when it is found in ``min_documents``.  Long lines do
    not recur by chance, so they need fewer documents, down to two from
    ``long_words`` on.  Lines shorter than ``min_words`` are often ordinary
    speech: they need ``short_documents``, doubled for each further word that
    is missing, and only numbers may vary in them.  Blank lines stay.
    ``leading`` is the number of words in the tree, ``agreement`` the part of a
    line's words that must agree within a template."""

    min_documents: int = 10
    min_words: int = 5
    long_words: int = 50
    short_documents: int = 32
    leading: int = 3
    agreement: float = 0.7


def masked(line: Column) -> Column:
    return F.regexp_replace(F.trim(line), "[0-9]+", "0")


def _needed(words: Column, rules: TemplateRules) -> Column:
    """In how many documents a template of so many words recurs."""
    usual = F.least(F.lit(rules.min_documents), F.greatest(F.lit(2), F.ceil(2 * rules.long_words / words)))
    short = rules.short_documents * F.pow(F.lit(2), rules.min_words - 1 - words)
    return F.when(words < rules.min_words, short).otherwise(usual).cast("int")


def _lines(docs: DataFrame, text: str, rules: TemplateRules) -> DataFrame:
    """A row per line with its leaf, the key of its masked words and the documents
    needed; the other columns of the document go with its first line."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.col(text).isNull().alias("_null"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), others.alias("rest"), F.col(text).alias("text"))
    lines = rows.select("row", "rest", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("no", "line"))
    # Each step is a select of its own, so that no line is masked or split twice.
    lines = lines.withColumn("masked", masked(F.col("line")))
    lines = lines.withColumn("words", F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(" "), F.lit(""))) + 1)
    short = F.col("words") < rules.min_words
    start = F.when(short, F.col("masked")).otherwise(F.substring_index("masked", " ", rules.leading))
    filled = F.col("masked") != ""
    return lines.select(
        "row", "no", F.when(F.col("no") == 0, F.col("rest")).alias("rest"), "line",
        F.when(filled, F.xxhash64(F.col("words") - 1, start)).alias("leaf"),
        F.when(filled, F.xxhash64("masked")).alias("key"),
        F.when(filled, _needed(F.col("words"), rules)).alias("needed"),
    )


def _templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """``(leaf, key, template)``; 0 is the main template of a leaf."""
    kinds = stored(
        lines.groupBy("leaf", "key", "row").agg(F.min("line").alias("line"))
        .groupBy("leaf", "key").agg(F.count(F.lit(1)).alias("documents"), F.min("line").alias("line")),
        "line-kinds",
    )
    # Leaves with one kind of line have nothing to learn.
    mixed = kinds.groupBy("leaf").agg(F.sum("documents").alias("all"), F.min("key").alias("k0"), F.max("key").alias("k1"))
    mixed = mixed.filter("k0 <> k1").select(F.col("leaf").alias("_leaf"), "all")
    tokens = kinds.join(mixed, kinds["leaf"] == mixed["_leaf"]).withColumn(
        "words", F.split(masked(F.col("line")), " ", -1)
    ).select(
        "leaf", "key", "documents", "all", F.size("words").alias("size"),
        F.posexplode(F.slice("words", F.lit(rules.leading + 1), F.size("words"))).alias("at", "word"),
    ).withColumn("token", F.xxhash64("leaf", "at", "word")).drop("at", "word")
    # Kinds count once here, so a line with many copies does not outweigh a template with many names.
    common = tokens.groupBy("token", "all").agg(F.count(F.lit(1)).alias("n"), F.sum("documents").alias("in")).select(
        F.col("token").alias("_token"), "n", (2 * F.col("in") > F.col("all")).cast("int").alias("usual")
    )
    judged = tokens.join(common, tokens["token"] == common["_token"]).groupBy("leaf", "key", "size").agg(
        F.sum("usual").alias("usual"), F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "token"))).alias("tokens")
    )
    # The leading words are the same in the whole leaf.
    agreeing = F.greatest(F.ceil(F.col("size") * rules.agreement).cast("int") - rules.leading, F.lit(0))
    general = F.when(F.col("usual") >= agreeing, F.lit(0)).otherwise(F.xxhash64(F.slice("tokens.token", F.lit(1), agreeing)))
    judged = judged.select(F.col("leaf").alias("_leaf"), F.col("key").alias("_key"), general.alias("template"))
    return kinds.join(judged, (kinds["leaf"] == judged["_leaf"]) & (kinds["key"] == judged["_key"]), "left").select(
        "leaf", "key", F.coalesce("template", "key").alias("template")
    )


def drop_recurring_lines(docs: DataFrame, text: str = "text", rules: TemplateRules | None = None,
                         counts: bool = False) -> DataFrame:
    """``docs`` with each recurring template left only where it comes first.

    A template's first line, in the order in which documents are stored, stays,
    so text that many documents share is not lost altogether.  Documents are
    never dropped: one that loses all lines has an empty text.  Null texts stay
    null.  Documents are told apart by their place in the table, so null ids
    and repeated rows count one by one.  With ``counts``, ``n_lines`` and
    ``n_dropped`` are added (replacing columns of those names).
    """
    rules = rules or TemplateRules()
    if counts:
        docs = docs.drop("n_lines", "n_dropped")
    lines = stored(_lines(docs, text, rules), "lines")
    found = lines.filter("leaf is not null")
    leaves = stored(
        found.groupBy("leaf", "needed").agg(F.count(F.lit(1)).alias("n")).filter("n >= needed").select("leaf"),
        "leaves",
    )
    near = F.broadcast(leaves) if leaves.count() <= BROADCAST_LEAVES else leaves
    # Read twice rather than stored: only the first reader needs the text.
    busy = found.drop("rest").join(near, "leaf", "left_semi")
    kinds = _templates(busy, rules)
    named = stored(busy.select("row", "no", "leaf", "key", "needed").join(kinds, ["leaf", "key"]), "named-lines")
    recurring = (
        named.groupBy("leaf", "template", "needed", "row").agg(F.min("no").alias("no"))
        .groupBy("leaf", "template", "needed").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "no")).alias("first"))
        .filter("n >= needed").drop("n", "needed")
    )
    gone = named.join(recurring, ["leaf", "template"]).filter(F.struct("row", "no") != F.col("first"))
    # Both sides are grouped by document, so the join needs no further shuffle.
    gone = gone.groupBy(F.col("row").alias("_row")).agg(F.collect_list("no").alias("gone"))
    whole = lines.groupBy("row").agg(
        F.first("rest", ignorenulls=True).alias("rest"), F.sort_array(F.collect_list(F.struct("no", "line"))).alias("lines")
    )
    whole = whole.join(gone, whole["row"] == gone["_row"], "left")
    left = let(
        F.col("lines.line"),
        lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "gone"), lambda i: x[i]),
    )
    kept = F.array_join(F.when(F.col("gone").isNull(), F.col("lines.line")).otherwise(left), "\n")
    columns = [F.when(~F.col("rest._null"), kept).alias(c) if c == text else F.col("rest")[c].alias(c) for c in docs.columns]
    if counts:
        dropped = F.coalesce(F.size("gone"), F.lit(0))
        columns += [F.size("lines").alias("n_lines"), F.greatest(dropped, F.lit(0)).alias("n_dropped")]
    return whole.select(*columns)
