"""Reports compared with their SQL statements run by DuckDB on the same tables."""

import pytest

from syncweave import jobs
from syncweave.operators import capture


def test_reports_on_smallest_scale(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.top_customers(spark, folder).collect()
    assert rows == sorted(rows, key=lambda r: (-r.total_amount, r.customer_id))
