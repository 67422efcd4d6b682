"""Replacing personal numbers and dates by pseudonyms of the same format.

A Feistel network permutes all values of a format under a key: a value is cut
in two, and the halves take turns in shifting each other's characters by a keyed
hash.  So equal values get equal pseudonyms in every document, different ones
never meet, and only who holds the key can undo it.  Check digits, octets and
calendar dates stay valid.  Everything runs inside Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import let

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# What is looked for; numbers must also pass the checks in ``_pseudonym``.
CARD = (
    r"(?<![0-9])[0-9]{13,19}(?![0-9])"
    r"|(?<![0-9])[0-9]{4}(?<c>[ -])(?:[0-9]{4}\k<c>[0-9]{4}\k<c>[0-9]{1,4}(?:\k<c>[0-9]{1,3})?|[0-9]{6}\k<c>[0-9]{4,5})(?![0-9]|-[0-9])"
)
PHONE = (
    r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])"
    r"|\+(?=(?:[0-9][ .-]?){8})[0-9]{1,3}(?:[ .-]?[0-9]{1,4}){2,5}(?![0-9]|[.-][0-9])"
    r"|(?<![0-9]|[0-9][.-])[0-9]{3}(?<p>[ .-])[0-9]{3}\k<p>[0-9]{4}(?![0-9]|[.-][0-9])"
)
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = (
    r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
    r"|(?<![0-9/.-])(?:[0-9]{4}(?<y>[/.])[0-9]{2}\k<y>[0-9]{2}|[0-9]{2}(?<d>[/.-])[0-9]{2}\k<d>[0-9]{4})(?![0-9]|[/.-][0-9])"
)
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
PRIVATE = "|".join([MAIL, SECRET, CARD, PHONE, ADDRESS, DATE])

# Dates from 1900-01-01 on, as two numbers below 270: up to 2099-08-05.
FIRST_DAY, SIDE = "1900-01-01", 270


def _stream(key: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("\n", F.lit(key), turn.cast("string"), half), 256)


def _number(stream: Column, i: Column | int, width: int) -> Column:
    """The i-th number of ``width`` hex digits, starting over at the end."""
    at = F.lit(i) % (64 // width) if isinstance(i, int) else i % (64 // width)
    return F.conv(F.substring(stream, at * width + 1, F.lit(width)), 16, 10).cast("int")


def _shifted(text: Column, stream: Column, alphabets: tuple[str, ...], sign: int) -> Column:
    """Each character moved within its alphabet; others stay."""

    def move(c: Column, i: Column) -> Column:
        out = c
        for a in alphabets:
            at = F.pmod(F.instr(F.lit(a), c) - 1 + sign * _number(stream, i, 4), F.lit(len(a)))
            out = F.when(F.contains(F.lit(a), c), F.substring(F.lit(a), at + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), move), "")


def permute(text: Column, key: str, *alphabets: str, undo: bool = False) -> Column:
    """A keyed permutation of the strings that have this string's format."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def step(s: Column, turn: Column) -> Column:
        if undo:
            return F.struct(_shifted(s["b"], _stream(key, turn, s["a"]), alphabets, -1).alias("a"), s["a"].alias("b"))
        return F.struct(s["b"].alias("a"), _shifted(s["a"], _stream(key, turn, s["b"]), alphabets, 1).alias("b"))

    turns = F.array(*[F.lit(k) for k in (reversed(range(ROUNDS)) if undo else range(ROUNDS))])
    return F.aggregate(turns, start, step, lambda s: F.concat(s["a"], s["b"]))


def _date(text: Column, key: str, undo: bool) -> Column:
    first = F.to_date(F.lit(FIRST_DAY))
    day = F.datediff(F.try_to_date(text, "yyyy-MM-dd"), first)
    start = F.struct(F.floor(day / SIDE).cast("int").alias("a"), (day % SIDE).cast("int").alias("b"))

    def step(s: Column, turn: Column) -> Column:
        kept, moved = (s["a"], s["b"]) if undo else (s["b"], s["a"])
        shift = _number(_stream(key, turn, kept.cast("string")), 0, 4)
        moved = F.pmod(moved - shift if undo else moved + shift, F.lit(SIDE))
        return F.struct(*((moved.alias("a"), kept.alias("b")) if undo else (kept.alias("a"), moved.alias("b"))))

    turns = F.array(*[F.lit(k) for k in (reversed(range(ROUNDS)) if undo else range(ROUNDS))])
    moved = F.aggregate(turns, start, step, lambda s: F.date_add(first, s["a"] * SIDE + s["b"]))
    return F.when((day >= 0) & (day < SIDE * SIDE), F.date_format(moved, "yyyy-MM-dd")).otherwise(text)


def _laid_out(digits: Column, like: Column) -> Column:
    """``digits`` in the places that the digits of ``like`` have."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def put(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(
            F.concat(s["out"], F.when(digit, F.substring(digits, s["next"], F.lit(1))).otherwise(c)).alias("out"),
            (s["next"] + digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.filter(F.split(like, ""), lambda c: c != ""), start, put, lambda s: s["out"])


def _pseudonym(found: Column, key: str, undo: bool) -> Column:
    """The pseudonym of one match, or the match itself where it is not valid."""

    def mixed(text: Column, kind: str, *alphabets: str) -> Column:
        return permute(text, f"{key}\n{kind}", *alphabets, undo=undo)

    def bare(m: Column) -> Column:
        return F.regexp_replace(m, "[^0-9]", "")

    def phone(m: Column) -> Column:
        # A country code that is set apart stays.
        code = F.regexp_extract(m, r"^\+[0-9]{1,3}(?=[^0-9])", 0)
        rest = F.substring(m, F.length(code) + 1, F.length(m))
        return F.concat(code, let(mixed(bare(rest), "phone", DIGITS), lambda d: _laid_out(d, rest)))

    def day_first(m: Column) -> Column:
        iso = F.concat_ws("-", F.substring(m, 7, 4), F.substring(m, 4, 2), F.substring(m, 1, 2))
        moved = let(iso, lambda x: _date(x, f"{key}\ndate", undo))
        return let(moved, lambda x: _laid_out(F.concat(F.substring(x, 9, 2), F.substring(x, 6, 2), F.substring(x, 1, 4)), m))

    def year_first(m: Column) -> Column:
        moved = let(F.regexp_replace(m, "[/.]", "-"), lambda x: _date(x, f"{key}\ndate", undo))
        return let(moved, lambda x: _laid_out(bare(x), m))

    def card(m: Column) -> Column:
        # All but the check digit move; that one is worked out anew.
        body = mixed(F.substring(m, F.lit(1), F.length(m) - 1), "card", DIGITS)
        tries = lambda b: F.filter(F.array(*[F.concat(b, F.lit(d)) for d in DIGITS]), lambda x: F.call_function("luhn_check", x))
        return F.when(F.call_function("luhn_check", m), let(body, tries)[0]).otherwise(m)

    def address(m: Column) -> Column:
        octets = F.split(m, r"\.")
        hexed = F.array_join(F.transform(octets, lambda o: F.lpad(F.conv(o, 10, 16), 2, "0")), "")
        moved = let(
            mixed(hexed, "address", DIGITS + "ABCDEF"),
            lambda h: F.concat_ws(".", *[F.conv(F.substring(h, k, 2), 16, 10) for k in (1, 3, 5, 7)]),
        )
        plain = F.forall(octets, lambda o: (o.cast("int") < 256) & (o == o.cast("int").cast("string")))
        return F.when(plain, moved).otherwise(m)

    return (
        F.when(F.contains(found, F.lit("@")), F.concat(
            mixed(F.substring_index(found, "@", 1), "mail", DIGITS, LOWER, UPPER), F.lit("@"), F.substring_index(found, "@", -1)))
        .when(found.rlike(r"^[+(]|^[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$"), phone(found))
        .when(found.rlike(r"^[0-9]{2}[/.-][0-9]{2}[/.-][0-9]{4}$"), day_first(found))
        .when(found.rlike(r"^[0-9]{4}[/.-][0-9]{2}[/.-][0-9]{2}$"), year_first(found))
        .when(F.contains(found, F.lit(".")), address(found))
        .when(found.rlike("[ -]"), let(let(bare(found), card), lambda d: _laid_out(d, found)))
        .when(F.length(found) < 32, card(found))
        .when(found.rlike("[A-F]"), mixed(found, "secret", DIGITS + "ABCDEF"))
        .otherwise(mixed(found, "secret", DIGITS + "abcdef"))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", undo: bool = False) -> DataFrame:
    """Replace personal values in ``text`` and add ``n_replaced``.

    Covers card numbers with a right check digit, telephone numbers, IPv4
    addresses, dates, the names in mail addresses, and hexadecimal secrets.
    Cards and telephone numbers may be grouped, and get the same new digits in
    every layout.  Dates have the year first, or the day, the month and the year;
    those with the month first stay if their day is above 12.
    Long numbers that are no cards, and impossible dates or addresses, stay.
    With ``undo`` and the same key, the texts come back.  Null texts stay null
    and empty ones empty; rows are never joined or dropped.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(PRIVATE), F.lit(0))
    between = F.split(F.col(text), PRIVATE, -1)
    parts = docs.withColumn("_found", F.when(F.col(text).rlike("[0-9@]"), found)).withColumn(
        "_new", F.transform("_found", lambda m: _pseudonym(m, key, undo))
    )
    whole = F.array_join(F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return parts.withColumns({
        "n_replaced": F.greatest(F.coalesce(changed, F.lit(0)), F.lit(0)),
        text: F.when(F.size("_found") > 0, whole).otherwise(F.col(text)),
    }).select(*[c for c in docs.columns if c != "n_replaced"], "n_replaced")
