"""Language-agnostic text shape features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lossbook.llm.words import Words, lengths_to_offsets

N_SHAPE_FEATURES = 12


def compute_shape_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``N_SHAPE_FEATURES`` features per text; all zeros if it has no words."""
    words = Words.split(texts)
    distinct = words.distinct
    n_words = np.maximum(words.counts, 1)

    def mean(word_values: np.ndarray | pa.Array) -> np.ndarray:
        return words.sum_by_text(np.asarray(word_values, np.int32)) / n_words

    n_bytes = pc.binary_length(distinct).to_numpy()
    n_chars = pc.utf8_length(distinct).to_numpy()
    n_punct, n_digits = (
        _count_bytes(distinct, chars) for chars in (string.punctuation, string.digits)
    )
    mean_length = np.maximum(mean(n_chars), 1)
    return np.column_stack(
        [
            np.log(n_words),
            np.log(mean_length),
            mean(n_punct) / mean_length,
            mean(n_digits) / mean_length,
            mean(n_punct == n_bytes),
            mean(n_punct > 1),
            mean(n_chars <= 3),
            mean(pc.utf8_is_upper(distinct)),
            mean(pc.utf8_is_title(distinct)),
            *(_compute_repetition_features(words) / n_words),
        ]
    )


def shape_lists(texts: pa.Array) -> pa.ListArray:
    """Return the result of ``compute_shape_features`` as one Arrow list per text."""
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * N_SHAPE_FEATURES
    return pa.ListArray.from_arrays(offsets, compute_shape_features(texts).ravel())


def _count_bytes(words: pa.Array, characters: str) -> np.ndarray:
    """Count the occurrences of the given ASCII characters in each word."""
    byte_mask = np.isin(np.arange(256), list(characters.encode()))
    (joined,) = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")
    prefix_sums = lengths_to_offsets(
        byte_mask[np.frombuffer(joined.as_buffer(), np.uint8)]
    )
    return np.diff(prefix_sums[lengths_to_offsets(pc.binary_length(words).to_numpy())])


def _compute_repetition_features(words: Words) -> np.ndarray:
    """Count each text's repeated words, adjacent repeats and repeats of its most frequent word."""
    n_texts = len(words.counts)
    text_ids = words.owners
    keys = text_ids << 32 | words.codes
    n_adjacent = np.bincount(text_ids[1:][keys[1:] == keys[:-1]], minlength=n_texts)
    keys, counts = np.unique(keys, return_counts=True)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys >> 32, counts - 1)
    return np.stack(
        [
            words.counts - np.bincount(keys >> 32, minlength=n_texts),
            n_adjacent,
            max_repeats,
        ]
    )
