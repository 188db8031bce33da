"""Dictionary encoding and caching, to process each distinct word in a batch only once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum bytes of cached words, excluding the newest chunk; about 1.4 million typical words.
CACHE_BYTES = 20 << 20
_CACHE_CHUNKS = 32


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        distinct: The dictionary of distinct words.
        codes: Index into ``distinct`` for each word occurrence, in order.
        bounds: Start offset of each text in ``codes``, followed by the final end offset.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Encode one list of strings per text, dropping empty strings."""
        flat = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        empty_indices = np.flatnonzero(pc.binary_length(flat).to_numpy() == 0)
        encoded = flat.dictionary_encode()
        codes = np.delete(encoded.indices.to_numpy(), empty_indices)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word occurrence."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Given one value per distinct word, sum the values of the words in each text."""
        totals = np.zeros(len(self.bounds) - 1, word_values.dtype)
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(
            word_values[self.codes], self.bounds[:-1][non_empty]
        )
        return totals

    def concat_by_text(self, word_values: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists of the words in each text."""
        decoded = word_values.take(self.codes)
        return pa.ListArray.from_arrays(
            decoded.offsets.take(self.bounds), decoded.values
        )


class WordCache:
    """Caches a function's per-word results in Arrow chunks, with FIFO eviction."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]) -> None:
        self._compute = compute
        self._words = [pa.array([], pa.string())]
        self._values = [compute([])]

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the function's value for each word. The words must be distinct."""
        indices = pc.index_in(pa.chunked_array(self._words), value_set=words)
        cached = pa.chunked_array(self._values).filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        computed = self._compute(new_words.to_pylist())
        self._remember(new_words, computed)
        order = np.argsort(np.concatenate([hits, misses]))
        return pa.concat_arrays([*cached.chunks, computed]).take(order)

    def _remember(self, words: pa.Array, values: pa.Array) -> None:
        has_capacity = self._words[-1].nbytes < CACHE_BYTES / _CACHE_CHUNKS
        for chunks, added in ((self._words, words), (self._values, values)):
            chunks.append(
                pa.concat_arrays([chunks.pop(), added]) if has_capacity else added
            )
        while sum(chunk.nbytes for chunk in self._words[:-1]) > CACHE_BYTES:
            del self._words[0], self._values[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of these lengths, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    shifts = (starts - (sizes.cumsum(dtype=np.int64) - sizes)).repeat(sizes)
    return shifts + np.arange(len(shifts))


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest unsigned integer type that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def find_vocabulary_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if absent. The words must be distinct.

    The hash table is built on the words, since the vocabulary may be far larger.
    """
    matches = pc.index_in(vocabulary, value_set=words)
    indices = np.full(len(words), -1)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and byte offsets of an array of non-null strings."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return b"", offsets
    _, offsets_buffer, data_buffer = texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int32, texts.offset + 1)[-1]
    return data_buffer.slice(start, offsets[-1]).to_pybytes(), offsets


def group_into_lists(
    n_groups: int, owners: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """Collect values into one list per group. The group indices, ``owners``, must be ascending."""
    offsets = lengths_to_offsets(np.bincount(owners, minlength=n_groups))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_int_lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive int32 lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()),
        pa.array(np.asarray(values, np.int32)),
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
