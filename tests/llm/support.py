"""Helpers for building small test DataFrames and random text."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillstream.llm.tasks import ddl_to_arrow_schema, rows_to_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"
# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score predicted starts ends n_removed component_id n_shingles tokens digest count row host"
    " path rule verdict features label fold shard vector rank ids n_tokens pre_token item_id"
    " distance lot"
).split()


def make_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from `rows`, adding any `CONFLICTING_COLUMNS` not in the schema."""
    arrow_schema = ddl_to_arrow_schema(schema)
    df = spark.createDataFrame(
        pa.table(rows_to_columns(list(rows), len(arrow_schema)), schema=arrow_schema)
    )
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {x}"
            for x in CONFLICTING_COLUMNS
            if x not in arrow_schema.names
        ),
    )


def collect_by_id(df):
    """Collect rows into a dict from the first column, which must be unique, to the other values."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def random_words(seed, count, vocabulary=10**6):
    """Generate `count` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def read_dataset_rows(data_dir, name):
    """Read a dataset's rows as dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_same_as_sql(df, statement, data_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement)
        assert df.columns == expected.columns
        assert sorted(map(tuple, df.collect())) == sorted(expected.fetchall())
