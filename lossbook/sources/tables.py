"""Versioned Parquet tables that support overwrites and upserts during concurrent reads.

Plain Parquet has no transactions: overwriting a directory destroys the old table before the new
one is complete. Each write therefore goes to a new directory and is committed by a small, numbered
manifest listing the table's paths. A job that fails midway leaves the table unchanged, and reading
a table is always a single Parquet scan.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from datetime import datetime
from pathlib import PurePosixPath
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.operators.joins import fits_broadcast, semi_join
from lossbook.operators.merge import IS_DELETED, merge_upsert, prune_by_key_ranges
from lossbook.sources.extracts import Extract
from lossbook.sources.schemas import LOADED_AT
from lossbook.storage import COMPRESSION, ScratchFolder, SharedPath, scratch_space

# Fact tables are partitioned by month so that reports benefit from partition pruning.
FACT_MONTH_COLUMNS = {
    "fct_premium_earned": "calendar_month",
    "fct_claims": "accident_month",
    "fct_claim_payments": "payment_month",
}

_VERSIONS_DIR = "_versions"
_EXTRACT_SUFFIX = ".csv"


class MissingTableError(LookupError):
    """Raised when a warehouse or one of its tables has not been built."""


class Table:
    """A versioned table that supports one writer at a time. Stored files are never deleted."""

    def __init__(self, location: SharedPath, partition_by: str | None = None) -> None:
        self.location = location
        self._partition_by = partition_by
        self._derived: dict[str, Column] = {}

    def deriving(self, columns: Mapping[str, Column]) -> Self:
        """Return a copy of this table that computes derived columns as the last step of a write.

        This keeps wide columns such as surrogate keys out of shuffles and sorts.
        """
        table = copy(self)
        table._derived = dict(columns)
        return table

    def exists(self) -> bool:
        return self._latest_version() > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        return self._scan(self._current())

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys_df``, pruning by the key ranges of its first column."""
        return semi_join(
            prune_by_key_ranges(self.read(), keys_df, keys_df.columns[0]),
            keys_df,
            keys_df.columns,
        )

    def latest_load(self) -> datetime | None:
        """Return the watermark (maximum load time) from the manifest, falling back to a scan."""
        watermark = self._current()["latest_load"]
        return (
            datetime.fromisoformat(watermark)
            if watermark
            else _get_max_loaded_at(self.read())
        )

    def replace(
        self, df: DataFrame, sort_by: Sequence[str] = (), track_watermark: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result.

        Args:
            sort_by: Keys of later merges. Sorting by them lets those merges skip most of each file.
            track_watermark: Record the maximum load time in the manifest, for ``latest_load``.
        """
        manifest = self._write(
            df, self._latest_version() + 1, self._partition_by, sort_by
        )
        stored_df = self._scan(manifest)
        self._commit(
            manifest, _get_max_loaded_at(stored_df) if track_watermark else None
        )
        return stored_df

    def merge(
        self, batch_df: DataFrame, keys: Sequence[str], track_watermark: bool = False
    ) -> DataFrame:
        """Upsert a batch by key using ``merge_upsert`` and return the updated table.

        Only files containing a matched key are rewritten, so a late-arriving row costs one small
        file regardless of partition size. Merging is idempotent, and an empty batch does not
        create a new version.
        """
        if not self.exists():
            return self.replace(merge_upsert(batch_df, [], keys), keys, track_watermark)
        current_manifest = self._current()
        target_df = self._scan(current_manifest)
        partition_by = current_manifest["partition_by"]
        with scratch_space(self.location.spark) as scratch:
            batch_df = scratch.hold(batch_df.drop(*self._derived))
            if {IS_DELETED, *target_df.columns}.issuperset(
                batch_df.columns
            ) and batch_df.isEmpty():
                return target_df
            pruned_df = prune_by_key_ranges(target_df, batch_df, keys[0]).select(
                *keys, "_metadata"
            )
            matched_files = (
                semi_join(pruned_df, batch_df, keys)
                .select("_metadata.file_path")
                .distinct()
                .collect()
            )
            stale_paths = {
                _get_relative_path(file_uri, partition_by)
                for (file_uri,) in matched_files
            }
            merged_df = merge_upsert(
                self._scan(current_manifest | {"paths": stale_paths}), [batch_df], keys
            )
            manifest = self._write(
                merged_df, current_manifest["number"] + 1, partition_by, keys
            )
            manifest["paths"] += sorted(
                self._opened(current_manifest["paths"], down_to=stale_paths)
                - stale_paths
            )
            # A delete may remove the latest row, so only a scan can determine the new watermark.
            should_record_watermark = (
                track_watermark and IS_DELETED not in batch_df.columns
            )
            watermarks = (
                (self.latest_load(), _get_max_loaded_at(batch_df))
                if should_record_watermark
                else ()
            )
        self._commit(manifest, max(filter(None, watermarks), default=None))
        return self._scan(manifest)

    def folder(self) -> str:
        """Return one directory holding the whole table for external tools, compacting if needed."""
        if len(self._current()["paths"]) > 1:
            self.replace(self.read(), (), bool(self._current()["latest_load"]))
        return f"{self.location.uri}/{self._current()['paths'][0]}"

    def unused_paths(self) -> list[str]:
        """List the paths left by superseded or aborted writes, for an external retention job."""
        referenced = {_VERSIONS_DIR, *self._current()["paths"]}
        unreferenced = (
            self._opened(self.location.names(), down_to=referenced) - referenced
        )
        return sorted(f"{self.location.uri}/{path}" for path in unreferenced)

    def _opened(self, paths: Iterable[str], down_to: Iterable[str]) -> set[str]:
        """Recursively expand ancestors of ``down_to`` in ``paths`` into their child data paths."""
        ancestors = {
            str(parent) for path in down_to for parent in PurePosixPath(path).parents
        }
        paths = set(paths)
        while dirs_to_expand := paths & ancestors:
            entries = (
                (parent, name)
                for parent in dirs_to_expand
                for name in (self.location / parent).names()
            )
            paths = paths - dirs_to_expand | {
                "/".join(entry) for entry in entries if _is_data_path(entry[1])
            }
        return paths

    def _write(
        self,
        df: DataFrame,
        version: int,
        partition_by: str | None,
        sort_by: Sequence[str],
    ) -> dict:
        # Hive-style partition naming lets a single scan read the directories of multiple writes.
        write_dir = f"lossbook_write={version:08}-{uuid.uuid4().hex[:8]}"
        df = repartition_for_write(df, partition_by, sort_by).withColumns(self._derived)
        writer = df.write.option("compression", COMPRESSION)
        writer.parquet(f"{self.location.uri}/{write_dir}", partitionBy=partition_by)
        schema = df.schema.jsonValue()
        return {
            "number": version,
            "schema": schema,
            "partition_by": partition_by,
            "paths": [write_dir],
        }

    def _scan(self, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        base_path = self.location.uri
        reader = self.location.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{path}" for path in manifest["paths"]))
        return df.selectExpr(*(f"`{name.replace('`', '``')}`" for name in schema.names))

    def _commit(self, manifest: dict, watermark: datetime | None) -> None:
        # The version number was chosen before the write, so a concurrent commit causes an error.
        manifest_json = json.dumps(
            manifest | {"latest_load": watermark}, default=datetime.isoformat
        )
        self._version_file(manifest["number"]).create_text(manifest_json)

    def _current(self) -> dict:
        version = self._latest_version()
        manifest = (
            json.loads(self._version_file(version).read_text()) if version else {}
        )
        if "paths" not in manifest:
            raise MissingTableError(f"no table of this layout at {self.location.uri}")
        return manifest

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a growing directory listing.

        This relies on versions being numbered consecutively from 1.
        """

        def is_missing(version: int) -> bool:
            return not self._version_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version_file(self, version: int) -> SharedPath:
        return self.location / f"{_VERSIONS_DIR}/{version:08}.json"


class Warehouse:
    """A directory of tables.

    Args:
        location: Root path. Defaults to a temporary directory scoped to the session.
        partition_by: Maps table names to the partition column used when writing them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        partition_by: Mapping[str, str] = FACT_MONTH_COLUMNS,
    ) -> None:
        self.spark = spark
        self._partition_by = partition_by
        self.location = (
            SharedPath(spark, location) if location else ScratchFolder(spark)
        )

    def __getitem__(self, name: str) -> Table:
        return Table(self.location / name, self._partition_by.get(name))

    def extract(self, name: str) -> Extract:
        """Return the named CSV extract. Its path never collides with a table of the same name."""
        return Extract(self.location / f"{name}{_EXTRACT_SUFFIX}")

    def names(self) -> list[str]:
        """List the tables that have been built."""
        table_dirs = [
            name for name in self.location.names() if not name.endswith(_EXTRACT_SUFFIX)
        ]
        return [name for name in table_dirs if self[name].exists()]

    def require(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named tables, or raise ``MissingTableError`` listing all missing ones."""
        if not self.location.exists():
            raise MissingTableError(f"no warehouse at {self.location.uri}")
        tables = {name: self[name] for name in names}
        if missing := [name for name, table in tables.items() if not table.exists()]:
            raise MissingTableError(
                f"missing in {self.location.uri}: {', '.join(missing)}"
            )
        return {name: table.read() for name, table in tables.items()}

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for name in self.names():
            self[name].read().createOrReplaceTempView(name)


def repartition_for_write(
    df: DataFrame, partition_by: str | None, sort_by: Sequence[str]
) -> DataFrame:
    """Repartition and sort ``df`` so each partition is written as a few large, sorted files."""
    if partition_by:
        # Unlike a plain repartition, rebalancing splits skewed partitions.
        return df.hint("rebalance", partition_by).sortWithinPartitions(
            partition_by, *sort_by
        )
    if sort_by and not fits_broadcast(df):
        # Range partitioning clusters keys by file, so a batch of adjacent keys touches few files.
        df = df.repartitionByRange(*sort_by)
    return df.sortWithinPartitions(*sort_by) if sort_by else df


def _get_relative_path(file_uri: str, partition_by: str | None) -> str:
    return unquote("/".join(file_uri.split("/")[-3 if partition_by else -2 :]))


def _is_data_path(name: str) -> bool:
    """Return whether Spark reads this file or directory name as data, not as a hidden marker."""
    return "=" in name or not name.startswith(("_", "."))


def _get_max_loaded_at(df: DataFrame) -> datetime | None:
    return df.agg(F.max(LOADED_AT)).first()[0]
