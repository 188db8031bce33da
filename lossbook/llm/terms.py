"""Term counting and supervised term weighting based on association with a label."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lossbook.llm.training import sigmoid
from lossbook.llm.words import Words, group_into_lists

# Longer words also emit their prefixes of these lengths, so that unseen inflections match.
STEM_LENGTHS = (4, 5, 6, 7)

_TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
# Prior strength, in minority-class examples, that shrinks uncertain odds towards the base rate.
_PRIOR_EXAMPLES = 1.0
# Weak terms are weighted by this power of their odds, so hundreds do not outweigh a strong term.
_SIGMOID_STEEPNESS = 6


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix in COO format, sorted by document and then by term."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class TermWeighting:
    """Corpus-level parameters for computing term weights.

    Attributes:
        n_texts: The number of documents in the corpus.
        base_rate: The fraction of examples that are positive.
        n_hit_terms: The number of terms seen in positive examples.
        midpoint: The odds ratio at which a term gets a weight of 0.5.
    """

    n_texts: int
    base_rate: float
    n_hit_terms: int
    midpoint: float

    def inverse_frequency(self, doc_freq: np.ndarray) -> np.ndarray:
        """Return the smoothed IDF for the given document frequencies, clipped to at least 1."""
        return 1 + np.log((1 + self.n_texts) / (1.0 + doc_freq.clip(1)))

    def association(self, n_pos: np.ndarray, n_neg: np.ndarray) -> np.ndarray:
        """Return each term's weight, which is never 0 and rises smoothly to 1 with its odds ratio.

        With many terms, some have high odds by chance. To correct for multiple comparisons, the
        odds are shrunk to the extent that the term's likelihood ratio falls below ``n_hit_terms``.

        Args:
            n_pos, n_neg: The number of positive and negative examples containing each term.
        """
        n_pos = n_pos.astype(float)
        n_neg = n_neg.astype(float)
        base_rate = self.base_rate
        rate = n_pos / (n_pos + n_neg).clip(1)
        llr = n_pos * np.log(np.where(n_pos > 0, rate / base_rate, 1))
        llr += n_neg * np.log(np.where(n_neg > 0, (1 - rate) / (1 - base_rate), 1))
        shrinkage = sigmoid(np.log1p(self.n_hit_terms) - llr)
        prior = shrinkage * _PRIOR_EXAMPLES / min(base_rate, 1 - base_rate) + (
            1 - shrinkage
        )
        odds_ratio = (n_pos / base_rate + prior) / (n_neg / (1 - base_rate) + prior)
        return 1 / (1 + (self.midpoint / odds_ratio) ** _SIGMOID_STEEPNESS)


def count_terms(texts: pa.Array) -> tuple[TermCounts, pa.Array]:
    """Return the document-term count matrix and its vocabulary.

    Terms are lowercased runs of letters and digits, plus their prefix stems, which end in ``*``.
    """
    words = Words.split(texts)
    runs = pc.split_pattern_regex(pc.utf8_lower(words.distinct), _TERM_SEPARATOR)
    tokens = runs.flatten()
    parent_indices = runs.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    term_arrays = [tokens.filter(lengths > 0)]
    word_ids = [parent_indices[lengths > 0]]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens.filter(lengths > length), 0, length)
        term_arrays.append(pc.binary_join_element_wise(stems, "*", ""))
        word_ids.append(parent_indices[lengths > length])
    terms = pa.concat_arrays(term_arrays).dictionary_encode()
    word_ids = np.concatenate(word_ids)
    order = np.argsort(word_ids, kind="stable")
    word_terms = group_into_lists(
        len(words.distinct), word_ids, terms.indices.take(order)
    )

    text_terms = words.concat_by_text(word_terms)
    bits = len(terms.dictionary).bit_length()
    keys = (
        text_terms.value_parent_indices().to_numpy() << bits
        | text_terms.flatten().to_numpy()
    )
    fits_int32 = len(texts) << bits < 2**31
    keys, counts = np.unique(
        keys.astype(np.int32) if fits_int32 else keys, return_counts=True
    )
    return TermCounts(keys >> bits, keys & ((1 << bits) - 1), counts), terms.dictionary
