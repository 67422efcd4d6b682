"""Business reports over one replica's snapshots.

Spend is always summed from order lines (quantity times unit price, exact
decimal) and aggregated before it meets the customers table, so the only
wide shuffles are the order/line join on ``order_id`` and the partial
aggregation on ``customer_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def clamp(value: int, low: int, high: int) -> int:
    return max(low, min(high, int(value)))


def _spend(orders: DataFrame, items: DataFrame, customers: DataFrame, replica: str, now: dt.datetime, days: int) -> DataFrame:
    days = clamp(days, 1, 365)
    cutoff = now - dt.timedelta(days=days)
    recent = orders.filter((F.col("replica") == replica) & (F.col("updated_at") >= F.lit(cutoff))).select(
        "order_id", "customer_id"
    )
    lines = items.filter(F.col("replica") == replica).select(
        "order_id", (F.col("quantity") * F.col("price")).alias("amount")
    )
    spend = (
        recent.join(lines, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("amount").cast(MONEY).alias("total_amount"), F.count(F.lit(1)).alias("item_count"))
    )
    names = customers.filter(F.col("replica") == replica).select("customer_id", "customer_name")
    return spend.join(names, "customer_id").select("customer_id", "customer_name", "total_amount", "item_count")


def customer_spend(orders, items, customers, *, replica="mysql", now, days=30) -> DataFrame:
    """Spend and line count over the last ``days`` days for every customer who has any."""
    return _spend(orders, items, customers, replica, now, days).orderBy(F.desc("total_amount"), "customer_id")


def top_customers(orders, items, customers, *, replica="mysql", now, days=30, limit=10) -> DataFrame:
    """The ``limit`` customers with the highest spend on orders updated in the last ``days`` days."""
    limit = clamp(limit, 1, 50)
    return (
        _spend(orders, items, customers, replica, now, days)
        .orderBy(F.desc("total_amount"), "customer_id")
        .limit(limit)
        .select("customer_id", "customer_name", "total_amount")
    )


def customer_leaderboard(orders, items, customers, *, replica="mysql", now, days=30, limit=10) -> DataFrame:
    """``top_customers`` numbered 1..n, the first three flagged, amounts as text."""
    top = top_customers(orders, items, customers, replica=replica, now=now, days=days, limit=limit)
    # The window runs over at most 50 rows, after the limit.
    w = Window.orderBy(F.desc("total_amount"), "customer_id")
    return (
        top.withColumn("rank", F.row_number().over(w).cast("int"))
        .select(
            "rank",
            "customer_id",
            "customer_name",
            "total_amount",
            (F.col("rank") <= 3).alias("top3"),
            F.col("total_amount").cast("string").alias("amount_text"),
        )
        .orderBy("rank")
    )


def top_with_ties(orders, items, customers, *, replica="mysql", now, days=30, n=10) -> DataFrame:
    """The top ``n`` customers by spend plus every customer tied with the n-th."""
    spend = _spend(orders, items, customers, replica, now, days).select("customer_id", "customer_name", "total_amount")
    n = max(1, int(n))
    cut = spend.select("total_amount").orderBy(F.desc("total_amount")).limit(n).agg(
        F.min("total_amount").alias("t"), F.count(F.lit(1)).alias("c")
    ).first()
    kept = spend if cut["c"] < n else spend.filter(F.col("total_amount") >= F.lit(cut["t"]).cast(MONEY))
    # rank = 1 + customers with a strictly larger total.  The kept rows have at
    # most n distinct totals, so the running count runs over a table of <= n rows.
    per_total = kept.groupBy("total_amount").agg(F.count(F.lit(1)).alias("k"))
    w = Window.orderBy(F.desc("total_amount")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_total.select("total_amount", (F.coalesce(F.sum("k").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(ranks, "total_amount").select("rank", "customer_id", "customer_name", "total_amount").orderBy(
        "rank", "customer_id"
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's total from its lines in exact decimal (0.00 without lines), beside the stored total."""
    sums = items.groupBy("replica", "order_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("total"))
    return orders.select("replica", "order_id", F.col("total_amount").alias("stored_total")).join(
        sums, ["replica", "order_id"], "left"
    ).select(
        "replica",
        "order_id",
        F.coalesce(F.col("total"), F.lit(0)).cast(MONEY).alias("total"),
        "stored_total",
    )


# DuckDB statement of the same reports, over the stored tables as views.
# ``$now`` is the newest change_log.created_at, the jobs' default clock.
def bought_together(items: DataFrame, replica: str) -> DataFrame:
    """Pairs of products that share an order, and their ``lift``: how many times more
    often than if they were bought independently.

    Several lines of one product in an order count once; lines without an order or
    a product count for nothing.
    """
    lines = items.filter((F.col("replica") == replica) & F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id").distinct()
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    a, b = (lines.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_both"))
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    all_orders = lines.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_both").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


SPEND_SQL = """
WITH recent AS (
  SELECT order_id, customer_id FROM shop_orders
  WHERE replica = 'mysql'
    AND updated_at >= (SELECT max(created_at) FROM change_log) - INTERVAL 30 DAY
), spend AS (
  SELECT r.customer_id, CAST(sum(i.quantity * i.price) AS DECIMAL(38,2)) AS total_amount,
         count(*) AS item_count
  FROM recent r JOIN order_items i ON i.order_id = r.order_id AND i.replica = 'mysql'
  GROUP BY r.customer_id
)
SELECT s.customer_id, c.customer_name, s.total_amount, s.item_count
FROM spend s JOIN customers c ON c.customer_id = s.customer_id AND c.replica = 'mysql'
"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, total_amount FROM ({SPEND_SQL}) t
ORDER BY total_amount DESC, customer_id LIMIT 10
"""

CUSTOMER_SPEND_SQL = f"""
SELECT * FROM ({SPEND_SQL}) t ORDER BY total_amount DESC, customer_id
"""

CUSTOMER_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank,
       customer_id, customer_name, total_amount,
       row_number() OVER (ORDER BY total_amount DESC, customer_id) <= 3 AS top3,
       CAST(total_amount AS VARCHAR) AS amount_text
FROM ({TOP_CUSTOMERS_SQL}) t ORDER BY rank
"""

TOP_WITH_TIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY total_amount DESC) AS INTEGER) AS rank,
         customer_id, customer_name, total_amount
  FROM ({SPEND_SQL}) t
) r WHERE rank <= 10 ORDER BY rank, customer_id
"""

ORDER_TOTALS_SQL = """
SELECT o.replica, o.order_id,
       CAST(coalesce((SELECT sum(i.quantity * i.price) FROM order_items i
                      WHERE i.replica = o.replica AND i.order_id = o.order_id), 0) AS DECIMAL(38,2)) AS total,
       o.total_amount AS stored_total
FROM shop_orders o
"""

BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE replica = 'postgres' AND order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM l GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both, any_value(na.orders) AS orders_a,
       any_value(nb.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM l)
         / (any_value(na.orders) * CAST(any_value(nb.orders) AS DOUBLE)) AS lift
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""
