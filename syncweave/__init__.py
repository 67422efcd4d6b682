"""syncweave: change capture, replication, conflict resolution and reporting for
tables kept in step across several writable replicas, written as Spark jobs.

Every operator is a function from DataFrames to DataFrames.  ``syncweave.jobs``
wraps them as ``(spark, data_dir)`` jobs that read a folder of Parquet tables.
"""

__all__ = ["specs", "session", "jobs"]
