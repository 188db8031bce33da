"""Store token ids in flat binary files, with Elias-Fano encoded document boundaries.

A token folder contains shards and a Parquet ``manifest`` that lists them in order:

* ``<shard>.ids`` contains the concatenated token ids of its documents as little-endian uint16, or
  uint32 if the vocabulary requires it. A trainer can memory-map the file.
* ``<shard>.idx`` contains ``MAGIC``, one byte for the id width, and two Elias-Fano sequences: the
  document boundaries and the ``doc_id`` values.

The manifest is written last, so a folder without one is incomplete. Executors access the folder
through PyArrow, which supports shared local paths, HDFS, S3, GCS and Azure.
"""

import os
import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from tokenizers import Encoding, Tokenizer

from lossbook.llm.elias_fano import EliasFano
from lossbook.llm.frames import whole_text
from lossbook.llm.words import WordCache, Words, to_int_lists, lengths_to_offsets
from lossbook.llm.workers import iter_equal_runs, prepare_workers, iter_row_slices
from lossbook.operators.sequences import preceding_frame
from lossbook.storage import SharedPath

MAGIC = b"LBTOKEF1"
MANIFEST = "manifest"

_READ_BATCH_TOKENS = 2 << 20
_READ_BATCH_DOCUMENTS = 1 << 16
_WHITESPACE_PROBE = " One  two,\tthree\n\n4 five's\x0b-\x0cSIX\r\n"


class TextEncoder:
    """Applies a ``tokenizers`` tokenizer to Arrow arrays, without adding special tokens.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenated ids of
    its words. Each distinct word is then encoded once and cached, which is many times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word is not None:
            words = Words.split(texts)
            return words.concat_by_text(self._by_word(words.distinct))
        ids = (self._encode(text).ids for text in texts.to_pylist())
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_word(self) -> WordCache | None:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return None
        per_word_ids = (
            self._encode_words(_WHITESPACE_PROBE.split()).flatten().to_pylist()
        )
        is_cacheable = per_word_ids == self._encode(_WHITESPACE_PROBE).ids
        return WordCache(self._encode_words) if is_cacheable else None

    def _encode(self, text: str | list[str]) -> Encoding:
        return self._tokenizer.encode(
            text, is_pretokenized=not isinstance(text, str), add_special_tokens=False
        )

    def _encode_words(self, words: list[str], batch_size: int = 256) -> pa.ListArray:
        lengths, ids = np.zeros(len(words), np.int64), []
        for start in range(0, len(words), batch_size):
            encoded = self._encode(words[start : start + batch_size])
            counts = np.bincount(np.array(encoded.word_ids, np.int64))
            lengths[start : start + len(counts)] = counts
            ids += encoded.ids
        return to_int_lists(lengths, ids)


class TokenShard:
    """Random-access reader for the documents in one shard of a token folder."""

    def __init__(self, folder_uri: str, name: str) -> None:
        self._files, folder = FileSystem.from_uri(folder_uri)
        self._ids_path = f"{folder}/{name}.ids"
        with self._files.open_input_stream(f"{folder}/{name}.idx") as index:
            if index.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{folder_uri}/{name}.idx is not a token index")
            self._id_type = np.dtype(f"<u{index.read(1)[0]}")
            self.boundaries = EliasFano.read(index)
            self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Read the token ids of one document without scanning the rest of the shard."""
        return self.tokens(*self.boundaries.select([position, position + 1]))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the range ``[start, stop)``."""
        width = self._id_type.itemsize
        with self._files.open_input_file(self._ids_path) as file:
            content = file.read_at(int(stop - start) * width, int(start) * width)
        return np.frombuffer(content, self._id_type, count=stop - start)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` of each document in ``[start, stop)``. Nulls come last."""
        ids = self._doc_ids.select(np.arange(start, min(stop, self._doc_ids.count)))
        return pa.concat_arrays(
            [pa.array(ids), pa.nulls(stop - start - len(ids), pa.int64())]
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 24,
) -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``. Long texts are never truncated or split
    across shards. Rows with duplicate ids are all written, ordered by text hash; rows with a null
    id come last. Other columns are ignored. Empty input gives an empty manifest.

    Writes are idempotent and atomic: a retried task writes the same bytes to the same file names,
    so executor failures are safe.

    Args:
        folder: Output folder on shared storage. It must not already contain a manifest.
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver.
        shard_tokens: Approximate maximum tokens per shard, which also bounds task memory.

    Returns:
        The manifest: ``shard``, ``n_docs``, ``n_tokens``, and ``start``, the global token offset.
    """
    spark = documents.sparkSession
    manifest_path = SharedPath(spark, folder) / MANIFEST
    if manifest_path.exists():
        raise FileExistsError(f"{folder} already holds token files")
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"end_id must fit a non-negative 32-bit integer, got {end_id}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    uri = SharedPath(spark, folder).qualified()
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_json))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _encode_batches(batches, encoder.value, end_id, id_type, shard_tokens)
        for name, parts in groupby(chunks, itemgetter(0)):
            _, doc_ids, lengths, ids = zip(*parts, strict=True)
            yield _write_shard(
                uri, name, pa.concat_arrays(doc_ids), np.concatenate(lengths), ids
            )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    shards_df = (
        documents.select(col("doc_id").cast("long"), whole_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("partition", spark_partition_id())
        .mapInArrow(write_partition, "shard string, n_docs long, n_tokens long")
    )
    # One narrow row per shard, so the running total is cheap even over millions of shards.
    token_offset = F.sum("n_tokens").over(preceding_frame(Window.orderBy("shard")))
    shards_df.withColumn("start", zeroifnull(token_offset)).write.parquet(
        manifest_path.uri
    )
    return spark.read.parquet(manifest_path.uri)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` is the document's global token offset.

    Args:
        packed: Return the ids as one binary value of little-endian unsigned 32-bit integers
            instead of as an array.
    """
    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
    uri = SharedPath(spark, folder).qualified()
    prepare_workers(spark)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard_batches(
                    TokenShard(uri, entry["shard"]), entry["start"], packed
                )

    n_partitions = min(manifest_df.count(), 4 * spark.sparkContext.defaultParallelism)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest_df.repartition(max(n_partitions, 1)).mapInArrow(read_shards, schema)


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    id_type: np.dtype,
    shard_tokens: int,
) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Yield chunks of consecutive documents as (shard name, doc ids, lengths, token ids).

    Shard assignment depends only on a document's token offset in the partition, not on batching.
    """
    token_offset = 0
    for batch in iter_row_slices(batches):
        encoded = encoder(batch["text"].cast(pa.string()))
        lengths = encoded.value_lengths().to_numpy() + 1
        text_token_ids = encoded.flatten().to_numpy().astype(id_type)
        ids = np.insert(text_token_ids, np.cumsum(lengths - 1), end_id)
        offsets = lengths_to_offsets(lengths)
        shard_indices = (token_offset + offsets[:-1]) // shard_tokens
        for lo, hi in iter_equal_runs(shard_indices):
            name = f"shard-{batch['partition'][0].as_py():07}-{shard_indices[lo]:06}"
            yield name, batch["doc_id"][lo:hi], lengths[lo:hi], ids[
                offsets[lo] : offsets[hi]
            ]
        token_offset += offsets[-1]


def _write_shard(
    folder_uri: str,
    name: str,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: tuple[np.ndarray, ...],
) -> pa.RecordBatch:
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    index = [
        MAGIC + bytes([ids[0].itemsize]),
        EliasFano.encode(lengths_to_offsets(lengths)).to_bytes(),
        EliasFano.encode(doc_ids.drop_null().to_numpy()).to_bytes(),
    ]
    for file_name, parts in ((f"{name}.ids", ids), (f"{name}.idx", index)):
        temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for part in parts:
                stream.write(part)
        fs.move(temp_path, f"{folder}/{file_name}")
    return pa.record_batch(
        {"shard": [name], "n_docs": [len(lengths)], "n_tokens": [lengths.sum()]}
    )


def _read_shard_batches(
    shard: TokenShard, start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch_start in range(0, len(shard), _READ_BATCH_DOCUMENTS):
        batch_stop = min(batch_start + _READ_BATCH_DOCUMENTS, len(shard))
        offsets = shard.boundaries.select(np.arange(batch_start, batch_stop + 1))
        for lo, hi in iter_equal_runs(offsets[:-1] // _READ_BATCH_TOKENS):
            lengths = np.diff(offsets[lo : hi + 1])
            ids = shard.tokens(offsets[lo], offsets[hi])
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(batch_start + lo, batch_start + hi),
                    "start": start + offsets[lo:hi],
                    "n_tokens": lengths,
                    "ids": (
                        _pack_ids(lengths, ids)
                        if packed
                        else to_int_lists(lengths, ids)
                    ),
                }
            )


def _pack_ids(lengths: np.ndarray, ids: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(4 * lengths).astype(np.int32)
    content = ids.astype("<u4")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
