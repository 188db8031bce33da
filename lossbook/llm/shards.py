"""Index shards stored as files of named arrays, which executors read and write on shared storage.

Shard data never passes through the driver. The folder must be on a filesystem that PyArrow
supports. On a locally mounted filesystem the files are memory-mapped, so workers on the same
machine share one copy.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, lit, octet_length, pmod, xxhash64

# Size limit of a worker's shard cache. Shards that do not fit are reopened on every access.
KEPT_BYTES = 256 << 20

Arrays = Mapping[str, np.ndarray | pa.Array]
Shard = TypeVar("Shard")


class ShardStore(Generic[Shard]):
    """A folder of numbered shard files. Pickling preserves their location, never their contents.

    Args:
        folder: Fully qualified URI, as returned by ``SharedPath.qualified``.
        unpack: Builds a shard from the arrays in its file.
    """

    def __init__(
        self, folder: str, count: int, unpack: Callable[[Arrays], Shard] = dict
    ) -> None:
        self.folder = folder
        self.count = count
        self._unpack = unpack
        self._kept: dict[int, Shard] = {}
        self._kept_bytes = 0

    def __reduce__(self) -> tuple:
        return ShardStore, (self.folder, self.count, self._unpack)

    def __iter__(self) -> Iterator[Shard]:
        return (self[number] for number in range(self.count))

    def __getitem__(self, number: int) -> Shard:
        if number in self._kept:
            return self._kept[number]
        arrays = self.read(number)
        shard = self._unpack(arrays)
        n_bytes = sum(values.nbytes for values in arrays.values())
        if self._kept_bytes + n_bytes <= KEPT_BYTES:
            self._kept[number], self._kept_bytes = shard, self._kept_bytes + n_bytes
        return shard

    def read(self, number: int) -> Arrays:
        """Read a shard, returning strings as Arrow arrays and numbers as read-only NumPy arrays."""
        fs, path = self._locate(number)
        is_local = isinstance(fs, LocalFileSystem)
        with pa.memory_map(path) if is_local else fs.open_input_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return {name: _unwrap_array(batch[name].values) for name in batch.schema.names}

    def write(self, number: int, arrays: Arrays) -> None:
        """Write flat arrays atomically. A retried task overwrites its previous output."""
        batch = pa.record_batch(
            {name: _wrap_as_list_array(values) for name, values in arrays.items()}
        )
        fs, path = self._locate(number)
        fs.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, path)

    def _locate(self, number: int) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(f"{self.folder}/{number:05}.arrow")


def assign_shards(df: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Hash-partition rows, assumed distinct, into shards of about ``shard_bytes`` of ``text``.

    Returns the DataFrame with a ``shard`` column added, and the shard count. No shard is empty,
    so empty input gives zero shards.
    """
    n_bytes = df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    bucket = pmod(xxhash64(*df.columns), lit(math.ceil(n_bytes / shard_bytes)))
    nonempty_buckets = sorted(row[0] for row in df.select(bucket).distinct().collect())
    number = array_position(lit(nonempty_buckets).cast("array<long>"), bucket) - 1
    return df.withColumn("shard", number), len(nonempty_buckets)


def _wrap_as_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.LargeListArray.from_arrays([0, len(values)], pa.array(values))


def _unwrap_array(values: pa.Array) -> np.ndarray | pa.Array:
    return (
        values
        if pa.types.is_string(values.type)
        else values.to_numpy(zero_copy_only=False)
    )
