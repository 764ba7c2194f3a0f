"""Validate a built-in query against its reference SQL, falling back to its acceptance criteria."""

import pyarrow as pa

from clickmill.specification import load_sql, sql_names
from tests.support import standards
from tests.support.comparison import assert_same_rows, run_sql


def assert_correct_result(query_name: str, result: pa.Table, data_dir: str):
    """Validate a query result and return the accuracy metric from its acceptance check, if any."""
    if query_name in sql_names():
        return assert_same_rows(result, run_sql(data_dir, load_sql(query_name)))
    return getattr(standards, query_name)(result, data_dir)
