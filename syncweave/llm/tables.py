"""Small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder

# What separates words: the space and the five ASCII controls from tab to
# carriage return.  Everything else, other Unicode spaces included, is text.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    The rows then no longer depend on shuffle files or earlier tasks, so a
    lost executor costs one task, and several later steps can read them
    without computing them again.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Inside nested lambdas a plain column would be evaluated again for every
    element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK, -1), lambda w: w != "")


def word_count(text: Column) -> Column:
    """The number of words, without keeping them."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_BREAK, -1)
    return let(
        parts,
        lambda p: F.size(p) - (p[0] == "").cast("int") - ((F.size(p) > 1) & (F.element_at(p, -1) == "")).cast("int"),
    ).cast("long")
