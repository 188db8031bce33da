"""Read the seven raw feeds from Parquet, CSV or catalog tables."""

from collections.abc import Callable, Collection, Mapping
from datetime import date, datetime, time, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lossbook.functions.dates import timestamp_ntz_literal
from lossbook.sources.csv_files import read_csv
from lossbook.sources.schemas import (
    LOADED_AT,
    SOURCE_COLUMNS,
    VERSIONED_FEEDS,
    feed_schema,
)


class Feeds:
    """Raw feeds by name. Each is loaded lazily with its declared schema."""

    def __init__(
        self, spark: SparkSession, read_feed: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._read = cache(read_feed)

    def __getitem__(self, feed: str) -> DataFrame:
        return self._read(feed)

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_path: str) -> "Feeds":
        """Read feeds from the files or directories ``<base_path>/<feed>.parquet``."""

        def read_feed(feed: str) -> DataFrame:
            return spark.read.schema(feed_schema(feed)).parquet(
                f"{base_path}/{feed}.parquet"
            )

        return cls(spark, read_feed)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        base_path: str,
        multiline: Collection[str] | None = None,
    ) -> "Feeds":
        """Read feeds from the files or directories ``<base_path>/<feed>.csv``.

        Args:
            multiline: The feeds whose values may contain line breaks. By default this is
                detected by scanning each feed; see ``read_csv``.
        """

        def read_feed(feed: str) -> DataFrame:
            is_multiline = None if multiline is None else feed in multiline
            return read_csv(
                spark, f"{base_path}/{feed}.csv", feed_schema(feed), is_multiline
            )

        return cls(spark, read_feed)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Feeds":
        """Read feeds from the catalog tables ``<database>.<feed>``."""

        def read_feed(feed: str) -> DataFrame:
            typed_columns = (
                col(name).cast(dtype) for name, dtype in SOURCE_COLUMNS[feed].items()
            )
            return spark.table(f"{database}.{feed}").select(*typed_columns)

        return cls(spark, read_feed)

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Feeds":
        """Return a copy with the given feeds overridden."""
        return Feeds(
            self.spark,
            lambda feed: overrides[feed] if feed in overrides else self[feed],
        )

    def loaded_by(self, cutoff_date: date) -> "Feeds":
        """Return the feeds as of the end of ``cutoff_date``, to reproduce that day's run."""
        return Feeds(
            self.spark, lambda feed: self[feed].filter(is_loaded_by(feed, cutoff_date))
        )

    def loaded_after(self, cutoff_date: date) -> "Feeds":
        """Return the feeds filtered to the rows that ``loaded_by`` excludes."""
        return Feeds(
            self.spark, lambda feed: self[feed].filter(~is_loaded_by(feed, cutoff_date))
        )


def is_loaded_by(feed: str, cutoff_date: date) -> Column:
    """Return a predicate matching the feed's rows loaded by the end of ``cutoff_date``."""
    cutoff_ts = timestamp_ntz_literal(
        datetime.combine(cutoff_date + timedelta(days=1), time.min)
    )
    return col(LOADED_AT) < cutoff_ts if feed in VERSIONED_FEEDS else lit(True)
