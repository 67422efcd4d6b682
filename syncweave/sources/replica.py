"""Reading a table as one replica holds it, or from every replica at once.

In storage each synced table is a single relation with a ``replica`` column,
so "reading from replica r" is a filter that Parquet evaluates at the scan.
A JDBC source can be put in its place with ``read_jdbc_table``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import specs
from ..functions.names import resolve_name


def replica_scan(snapshot: DataFrame, replica: str, replicas: Sequence[str] = specs.DEFAULT_REPLICAS) -> DataFrame:
    """Rows of one replica, every column but ``replica``, values unchanged.

    The name is trimmed and compared without case; ``pg`` and ``sqlserver``
    are aliases.  An unknown name raises ``ValueError``.
    """
    name = resolve_name(replica, replicas)
    return snapshot.filter(F.col("replica") == name).drop("replica")


def union_replicas(snapshot: DataFrame, replicas: DataFrame) -> DataFrame:
    """Every row of a table with its replica's rank; nothing merged or dropped.

    The replicas table is a handful of rows, so it is broadcast.
    """
    ranks = F.broadcast(replicas.select("replica", F.col("rank").cast("int").alias("rank")))
    cols = [c for c in snapshot.columns if c != "replica"]
    return snapshot.join(ranks, "replica", "left").select("replica", "rank", *cols)


def read_jdbc_table(spark: SparkSession, url: str, table: str, replica: str, properties: dict,
                    partition_column: str | None = None, lower: int = 0, upper: int = 0,
                    partitions: int = 1) -> DataFrame:
    """Read one synced table from a replica database over JDBC with the
    declared schema's columns, tagged with its replica name.

    With ``partition_column`` (a numeric column) the read is split into
    ``partitions`` parallel range queries.
    """
    s = specs.spec(table)
    reader = spark.read.options(**properties)
    if partition_column:
        df = reader.jdbc(url, s.name, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions)
    else:
        df = reader.jdbc(url, s.name)
    return df.select(
        F.lit(replica).alias("replica"), *[F.col(c.name).cast(c.dtype).alias(c.name) for c in s.columns]
    )


def write_jdbc_staging(df: DataFrame, url: str, staging_table: str, properties: dict) -> None:
    """Write rows to a staging table, from which one set-based MERGE applies them."""
    df.write.mode("overwrite").options(**properties).jdbc(url, staging_table)


UNION_REPLICAS_SQL = """
SELECT o.replica, CAST(r.rank AS INTEGER) AS rank, o.order_id, o.customer_id, o.order_date, o.total_amount,
       o.status, o.created_at, o.updated_at, o.updated_by_db, o.row_version
FROM shop_orders o LEFT JOIN replicas r ON r.replica = o.replica
"""

REPLICA_SCAN_SQL = """
SELECT product_id, product_name, price, stock, created_at, updated_at, updated_by_db, row_version
FROM products WHERE replica = 'postgres'
"""
