"""Reading stored tables with their declared schemas.

Tables live as Parquet under one folder, one ``<name>.parquet`` each.  Schemas
are never inferred: every read names the declared ``StructType``, so a column
that changed type fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import specs
from ..functions.names import replica_list


class Tables:
    """A folder of stored tables.  ``root`` may be any Hadoop path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(specs.declared_schema(name)).parquet(self.path(name))

    def snapshot(self, table: str) -> DataFrame:
        """A synced table's snapshot (all replicas), by log or snapshot name."""
        return self.read(specs.spec(table).snapshot)

    def snapshots(self) -> dict[str, DataFrame]:
        return {s.name: self.snapshot(s.name) for s in specs.SYNCED}

    def change_log(self) -> DataFrame:
        return self.read("change_log")

    def conflicts(self) -> DataFrame:
        return self.read("conflicts")

    def decisions(self) -> DataFrame:
        return self.read("decisions")

    def product_writes(self) -> DataFrame:
        return self.read("product_writes")

    def dump_files(self) -> DataFrame:
        return self.read("dump_files")

    def replicas(self) -> DataFrame:
        return self.read("replicas")

    def replica_list(self) -> list[tuple[str, int]]:
        """``(replica, rank)`` pairs in rank order (a small, bounded table)."""
        return replica_list(self.replicas())

    def as_of(self):
        """The time of the newest recorded change: the default ``now`` of jobs,
        so that reports replay the same way whatever the wall clock says."""
        return self.change_log().agg(F.max("created_at")).first()[0]


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table as Parquet under ``folder`` and return it read back from
    storage, which also cuts the lineage of whatever produced it."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # partition columns come back last; keep the written order
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
