"""Ad-hoc read-only SQL over one replica's tables.

The replica's snapshots are exposed as temporary views for the duration of
the call (``users``, ``customers``, ``products``, ``orders``, ``order_items``,
its own ``change_log`` rows and ``conflicts``).  The text must be a single query: it
is parsed wrapped as a subquery, which Spark's parser refuses for DML, DDL,
``WITH ... INSERT`` and multiple statements, so nothing runs before the check
passes.  Calls into the JVM, files, and tables other than these are refused.
Results are capped: one row more than the limit is fetched to report
truncation exactly.
"""

from __future__ import annotations

import re
import time
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import specs
from ..functions.images import JSON_OPTIONS

MAX_SQL_CHARS = 10_000
DEFAULT_LIMIT = 200
MAX_LIMIT = 1_000

RESULT_SCHEMA = T.StructType([
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("row_count", T.IntegerType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("took_ms", T.DoubleType()),
    T.StructField("rows", T.StringType()),
    T.StructField("error", T.StringType()),
])

_LEADING_COMMENTS = re.compile(r"^(\s*(--[^\n]*\n?|/\*.*?\*/))*\s*", re.S)
# Text literals, quoted names and comments, as Spark reads them.
_QUOTED = re.compile(
    r"""\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`(?:[^`]|``)*`|--(?:\\\n|[^\r\n])*|/\*.*?\*/""", re.S | re.I)
# Quotes without an end, comments inside comments and dollar quotes.
_UNCLEAR = re.compile(r"""['"`]|/\*|\*/|\$\w*\$""")
# Calls into the JVM, and names put together at run time.
_JVM_CALL = re.compile(r"\b(?:try_reflect|reflect|java_method|identifier)\s*\(", re.I)
_FILE = re.compile(r"\b\w+`?\s*\.\s*`[^`]*[/:\\][^`]*`")
_QUERY_START = re.compile(r"^(SELECT|WITH)\b", re.I)


def normalize_sql(text: str | None) -> str:
    """Trim the text and drop trailing semicolons."""
    t = (text or "").strip()
    while t.endswith(";"):
        t = t[:-1].rstrip()
    return t


def private_session(spark: SparkSession) -> SparkSession:
    """A session that sees no temporary views or functions of others, reads no files
    by path and puts no settings or environment variables into a query."""
    own = spark.newSession()
    own.conf.set("spark.sql.runSQLOnFiles", "false")
    own.conf.set("spark.sql.variable.substitute", "false")
    return own


def _bare(text: str) -> str:
    """The text without literals and comments; a quoted name becomes a plain word."""
    def plain(m: re.Match) -> str:
        quoted = m.group()
        if quoted.startswith("/*") and "/*" in quoted[2:]:
            return " /* "
        return re.sub(r"\W", "_", quoted[1:-1]) if quoted.startswith("`") else " "

    return _QUOTED.sub(plain, text)


def _other_tables(session: SparkSession, bare: str, views: Collection[str]) -> bool:
    """Whether the text names a database, a catalog or a stored table outside the views."""
    catalog = session.catalog
    spaces = {"global_temp", *(d.name for d in catalog.listDatabases()), *(c.name for c in catalog.listCatalogs())}
    stored = {t.name for t in catalog.listTables() if not t.isTemporary} - set(views)
    words = [rf"{re.escape(n)}\s*\." for n in spaces] + [rf"{re.escape(n)}\b" for n in stored]
    return re.search(rf"(?<![\w.])(?:{'|'.join(words)})", bare, re.I) is not None


def checked_query(session: SparkSession, text: str, views: Collection[str] = ()) -> DataFrame:
    """Parse ``text`` as one read-only query over ``views``; raises ``ValueError`` otherwise."""
    if not text:
        raise ValueError("empty query")
    if len(text) > MAX_SQL_CHARS:
        raise ValueError(f"query longer than {MAX_SQL_CHARS} characters")
    if not _QUERY_START.match(_LEADING_COMMENTS.sub("", text)):
        raise ValueError("only SELECT or WITH ... SELECT queries are allowed")
    bare = _bare(text)
    if _UNCLEAR.search(bare):
        raise ValueError("unclosed quotes, nested comments and dollar quotes are not allowed")
    if _JVM_CALL.search(bare) or _FILE.search(text) or _other_tables(session, bare, views):
        raise ValueError("queries may use the replica's tables only, and call no Java code")
    depth = 0
    for mark in re.findall("[()]", bare):
        depth += 1 if mark == "(" else -1
        if depth < 0:
            raise ValueError("unbalanced parentheses")
    try:
        return session.sql(f"SELECT * FROM (\n{text}\n) AS adhoc_query")
    except Exception as e:  # a parse or analysis error is the caller's answer
        first = next((line for line in str(e).splitlines() if line.strip()), type(e).__name__)
        raise ValueError(f"not a single read-only query: {first.strip()[:300]}") from e


def run_adhoc(spark: SparkSession, snapshots: dict[str, DataFrame], change_log: DataFrame, conflicts: DataFrame,
              replica: str, sql: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Run one query; the answer is a single row describing the result.

    ``spark`` and the tables should come from a ``private_session``, so that the query
    reaches nothing else.
    """
    limit = max(1, min(MAX_LIMIT, int(limit)))
    views = {s.name: snapshots[s.name].filter(F.col("replica") == replica).drop("replica") for s in specs.SYNCED}
    views["change_log"] = change_log.filter(F.col("source_db") == replica)
    views["conflicts"] = conflicts
    # the caller's own temporary views of the same names are put back afterwards
    existing = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    saved = {name: spark.table(name) for name in views if name in existing}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    text = normalize_sql(sql)
    started = time.perf_counter()
    try:
        df = checked_query(spark, text, views)
        # a join may return two columns of one name, so they are taken by position
        by_place = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
        named = [F.col(f"_{i}").alias(c) for i, c in enumerate(df.columns)]
        encoded = by_place.limit(limit + 1).select(F.to_json(F.struct(*named), JSON_OPTIONS).alias("j"))
        got = [r["j"] for r in encoded.collect()]  # at most limit + 1 rows
        took = (time.perf_counter() - started) * 1000.0
        kept = got[:limit]
        row = (df.columns, len(kept), len(got) > limit, took, "[" + ",".join(kept) + "]", None)
    except ValueError as e:
        row = (None, None, None, None, None, str(e))
    except Exception as e:  # errors while running are reported, not raised
        row = (None, None, None, None, None, f"{type(e).__name__}: {str(e).splitlines()[0][:300]}")
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in saved.items():
            df.createOrReplaceTempView(name)
    return spark.createDataFrame([row], RESULT_SCHEMA)


# Example queries over one replica's views, one per family of SQL feature.
STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS orders, sum(total_amount) AS stored_total
FROM orders GROUP BY status ORDER BY status;
"""

WINDOW_SQL = """
WITH spend AS (
  SELECT o.customer_id, date(o.order_date) AS day, sum(i.quantity * i.price) AS total, count(*) AS lines
  FROM orders o JOIN order_items i ON i.order_id = o.order_id
  GROUP BY o.customer_id, date(o.order_date)
)
SELECT c.customer_id, c.customer_name, s.day, s.total,
       rank() OVER (PARTITION BY s.day ORDER BY s.total DESC) AS spend_rank,
       dense_rank() OVER (PARTITION BY s.day ORDER BY s.lines DESC) AS lines_rank,
       lag(s.total) OVER (PARTITION BY s.customer_id ORDER BY s.day) AS previous_total,
       sum(s.total) OVER (PARTITION BY s.customer_id ORDER BY s.day
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       avg(s.total) OVER (PARTITION BY s.customer_id ORDER BY s.day
                          ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS moving_avg
FROM spend s JOIN customers c ON c.customer_id = s.customer_id
ORDER BY s.day DESC, spend_rank, c.customer_id
"""

SUBQUERY_SQL = """
WITH recent AS (
  SELECT * FROM orders
  WHERE updated_at >= (SELECT max(updated_at) FROM orders) - INTERVAL 30 DAYS
)
SELECT c.customer_id, c.customer_name,
       (SELECT count(*) FROM recent r WHERE r.customer_id = c.customer_id) AS recent_orders,
       (SELECT max(r.order_date) FROM recent r WHERE r.customer_id = c.customer_id) AS last_order
FROM customers c
WHERE EXISTS (SELECT 1 FROM recent r WHERE r.customer_id = c.customer_id)
  AND c.customer_id IN (SELECT customer_id FROM orders WHERE upper(trim(status)) = 'PAID')
  AND NOT EXISTS (SELECT 1 FROM orders x WHERE x.customer_id = c.customer_id AND x.status = 'CANCELLED'
                  AND x.total_amount > (SELECT avg(total_amount) FROM orders))
ORDER BY recent_orders DESC, c.customer_id
"""
