"""Helpers for running Arrow kernels on executors in size-bounded slices."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lossbook.storage import ScratchFolder

# Target bytes of text per kernel call. A single longer text is passed whole.
SLICE_BYTES = 4 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run Arrow kernels.

    Arrow batches are capped at ``SLICE_BYTES`` unless the session sets its own limit. Several
    copies of each batch are held off-heap, so Spark's default costs hundreds of megabytes.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)
    _ship_package(spark)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Make lossbook importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = ScratchFolder(spark) / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    zip_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.qualified())


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into evenly sized slices of about ``SLICE_BYTES``.

    Unused memory is released from Arrow's pool after each slice; the pool would otherwise retain
    it for the lifetime of the worker.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    total_bytes = end_offsets.max(initial=0) + 1
    for start, stop in iter_equal_runs(
        end_offsets * round(total_bytes / SLICE_BYTES) // total_bytes
    ):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def free_kernel_caches() -> None:
    """Free caches left by earlier kernels on a reused worker. Reference cycles keep them alive."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def iter_row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's batches, split by ``iter_text_slices`` on their ``text`` column."""
    free_kernel_caches()
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for each run of equal values. The values must be non-negative."""
    return pairwise(
        [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
    )


def apply_to_texts(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    texts: Column,
    returns: str,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF.

    The kernel is broadcast, so each worker deserialises it once and reuses its caches across tasks.
    It must be bounded in size, like a model or a vocabulary.
    """
    prepare_workers(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        free_kernel_caches()
        for batch in batches:
            for row_slice in iter_text_slices(batch):
                yield broadcast_kernel.value(batch[row_slice].cast(pa.string()))

    return arrow_udf(apply_kernel, returns)(texts)
