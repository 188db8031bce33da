"""Read and write UTF-8 CSV with a header and doubled quotes, leaving values unmodified."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV files with an explicit schema. Empty fields are read as null.

    A header mismatch, or a value that cannot be parsed as its type, fails the job that reads it.

    Args:
        multiline: Whether quoted values may contain line breaks. Multiline files are not
            splittable, so each is read by a single task. By default this is detected with a
            parallel scan: an embedded line break leaves a line with an odd number of quotes.
    """
    if multiline is None:
        has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
        multiline = not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=multiline, enforceSchema=False, mode="FAILFAST")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files without a schema, as string columns named by the header."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True)


def format_header_line(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that round-trip through ``read_csv``."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    # Override the comment character; otherwise the writer quotes lines that start with "#".
    writer.option("comment", "\0").csv(path, emptyValue="")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw records of one small CSV file, numbered from 1 starting with the header."""
    record_pattern = r'((?:"[^"]*+"|[^"\n]++)*+)\n'
    records = posexplode(regexp_extract_all("value", lit(record_pattern)))
    return (
        spark.read.text(path, wholetext=True)
        .select(records.alias("position", "line_text"))
        .select((col("position") + 1).alias("line_number"), "line_text")
    )


def format_for_report(df: DataFrame) -> DataFrame:
    """Format all columns as strings for extracts: True/False, floats to 4 places, full decimals."""
    return df.select(
        *(_format_value(col(name), dtype).alias(name) for name, dtype in df.dtypes)
    )


def _format_value(value: Column, dtype: str) -> Column:
    if dtype == "boolean":
        return when(value, "True").when(~value, "False")
    if dtype in ("float", "double"):
        return when(value.isNotNull(), format_string("%.4f", value))
    return value.cast("string")
