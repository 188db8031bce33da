"""Helpers for building small DataFrames and comparing results with their SQL specs."""

import inspect
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook import Book, Feeds
from lossbook.sources.schemas import FEED_COLUMNS, LOADED_AT, feed_schema
from lossbook.specs import build_spec_sql
from tests.awkward_feeds import TABLES
from tests.records import CUSTOMER, HOME, claim, make_installment, payment, policy


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from tuples. Dates, timestamps and decimals may be given as strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [
        pa.array([row[position] for row in rows]).cast(field.type)
        for position, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), schema)


def make_raw_feed(spark: SparkSession, feed: str, records: Sequence[dict]) -> DataFrame:
    """Build a raw feed from partial records, defaulting the load time and nulling other gaps."""
    with_defaults = [{LOADED_AT: "2025-01-01 00:00:00", **record} for record in records]
    rows = [
        tuple(record.get(name) for name in FEED_COLUMNS[feed])
        for record in with_defaults
    ]
    return make_df(spark, feed_schema(feed), rows)


def make_feeds(spark: SparkSession, **records: Sequence[dict]) -> Feeds:
    """Build feeds from the given records. Unspecified feeds are empty."""
    return Feeds(spark, lambda feed: make_raw_feed(spark, feed, records.get(feed, [])))


def make_valid_book(spark: SparkSession, **overrides: Sequence[dict]) -> Book:
    """Build a Book with one valid record per feed (no policy changes), unless overridden."""
    defaults = {
        "product_lines": [HOME],
        "customers": [CUSTOMER],
        "policies": [policy()],
        "premiums": [make_installment("P1-01", "2025-01-01", "2025-02-01")],
        "claims": [claim("L1")],
        "claim_payments": [payment("T1")],
    }
    return Book(make_feeds(spark, **defaults | overrides))


def texts(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the columns as tuples of strings, sorted left to right by their original values."""
    names = columns or df.columns
    sorted_df = df.orderBy(*names).select(*(df[name].cast("string") for name in names))
    return [tuple(row) for row in sorted_df.collect()]


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Override the session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the input row count of each stage in the block."""
    sc, counts = spark.sparkContext._jsc.sc(), []
    tracker = spark.sparkContext.statusTracker()
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield counts
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            counts.append(sc.statusStore().lastStageAttempt(stage_id).inputRecords())


def get_public_functions(module: ModuleType) -> list[Callable]:
    """Return the public functions defined in a module."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        f for name, f in functions if f.__module__ == module.__name__ and name[0] != "_"
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(
                f"create view {table} as from '{Path(data_dir) / table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_spec_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL spec and return a pandas DataFrame, casting decimals to floats for arithmetic."""
    table = run_sql(data_dir, build_spec_sql(name))
    decimal_columns = [
        field.name for field in table.schema if pa.types.is_decimal(field.type)
    ]
    return table.to_pandas().astype(dict.fromkeys(decimal_columns, float))


def assert_matches_spec(df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, build_spec_sql(name)))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring order. Only doubles have a tolerance."""
    assert not _column_types(actual).items() ^ _column_types(expected).items(), (
        actual.schema,
        expected.schema,
    )
    names = sorted(
        actual.schema.names, key=lambda name: _column_types(actual)[name] == "double"
    )
    actual_rows = _sorted_rows(actual, names)
    expected_rows = _sorted_rows(expected, names)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or all(
            map(_close, left, right)
        ), f"{names}\n{left}\n{right}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).removeprefix("large_") for field in table.schema
    }


def _sorted_rows(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    sorted_table = table.sort_by([(name, "ascending") for name in columns])
    return list(zip(*(sorted_table[name].to_pylist() for name in columns), strict=True))


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
