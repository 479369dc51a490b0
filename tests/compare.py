"""Reference results from DuckDB and NumPy, and order-insensitive row comparisons."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tillstream.plans import crosscheck

SQL_STEPS = crosscheck.load_statements(crosscheck.SQL_FOLDER / "steps")


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC datetimes."""
    table = df.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for every dataset in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir, statement):
    """Return the rows of a SQL statement, expanding `{name}` placeholders to shared subqueries."""
    subqueries = {name: f"({step})" for name, step in SQL_STEPS.items()}
    return connect_duckdb(data_dir).sql(statement.format(**subqueries)).fetchall()


def _row_sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance=1e-14):
    """Assert that rows match in any order, allowing only sub-cent floating-point error."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = expected if isinstance(expected, list) else collect_rows(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, statement, data_dir, tolerance=1e-14):
    """Assert that a DataFrame has the same column names, types and rows as a SQL result."""
    connection = connect_duckdb(data_dir)
    spark_types = {"VARCHAR": "string", "INTEGER": "int"}
    sql_schema = connection.sql(f"DESCRIBE {statement}").fetchall()
    expected_dtypes = [
        (name, spark_types.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, connection.sql(statement).fetchall(), tolerance)


def exact_page_rank(edges):
    """Return each node's degree and PageRank score, solving the linear system directly."""
    nodes = {
        node: index
        for index, node in enumerate({n for edge in edges for n in edge[:2]})
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes[a], nodes[b]] = weights[nodes[b], nodes[a]] = weight
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(nodes), 0.15 / max(len(nodes), 1)))
    return {
        node: (np.count_nonzero(weights[index]), pytest.approx(scores[index], rel=1e-3))
        for node, index in nodes.items()
    }
