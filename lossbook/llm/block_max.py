"""Exact nearest-neighbour search by weighted cosine similarity, using a block-max inverted index.

Rows are split into blocks, and each long posting list stores its maximum term count per block. A
search first reads the lists with the highest contribution per posting. The block maxima of the
unread lists give an upper bound on the remaining score of any row in a block, and blocks whose
bound is below the k-th best score are skipped. The remaining candidates are scored on all their
terms (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011; Dimopoulos,
Nepomnyachiy and Suel, 2013).

The index stores raw counts rather than weights, so it can be reused with any term weighting.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lossbook.llm.words import lengths_to_offsets, ranges
from lossbook.llm.workers import iter_equal_runs

# Similarities are compared at this many decimals, so that floating-point error does not break ties.
SCORE_DECIMALS = 9

# The constants below only affect speed and memory. Reading a short posting list is cheaper than
# computing upper bounds for it.
BLOCK_ROWS = 64
_SHORT_POSTING_LIST_LENGTH = 8
_SHORT_ROW_LENGTH = 256
_FIRST_POSTINGS = 1 << 11
_CHUNK_ENTRIES = 1 << 19
# Block maxima are sublinear TF values, rounded up to a multiple of this step to fit in one byte.
_BLOCK_MAX_STEP = 1 / 8


@dataclass(frozen=True)
class Rows:
    """Sparse rows in CSR format: sorted ``terms`` and their ``counts``, delimited by ``offsets``."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row IDs, terms, counts) for all entries, in chunks aligned to block boundaries."""
        for start_block, stop_block in iter_equal_runs(
            self.offsets[:-1:BLOCK_ROWS] // _CHUNK_ENTRIES
        ):
            offsets = self.offsets[
                start_block * BLOCK_ROWS : stop_block * BLOCK_ROWS + 1
            ]
            row_ids = np.repeat(
                start_block * BLOCK_ROWS + np.arange(len(offsets) - 1), np.diff(offsets)
            )
            yield row_ids, self.terms[offsets[0] : offsets[-1]], self.counts[
                offsets[0] : offsets[-1]
            ]

    def norms(self, scales: np.ndarray) -> np.ndarray:
        """Return each row's L2 norm, weighting each term by its scale times its sublinear TF."""
        squared_norms = np.zeros(len(self))
        for row_ids, terms, counts in self.chunks():
            weights = sublinear_tf(counts) * scales.take(terms)
            squared_norms += np.bincount(row_ids, weights * weights, len(self))
        return np.sqrt(squared_norms)

    def take(self, row_ids: np.ndarray) -> "Rows":
        """Select rows by ID. ``row_ids`` must not be empty. Long rows are copied as slices."""
        starts = self.offsets[row_ids]
        stops = self.offsets[row_ids + 1]
        offsets = np.zeros(len(row_ids) + 1, np.int64)
        np.cumsum(stops - starts, out=offsets[1:])
        if offsets[-1] <= _SHORT_ROW_LENGTH * len(row_ids):
            entry_indices = ranges(starts, stops - starts)
            return Rows(
                offsets, self.terms.take(entry_indices), self.counts.take(entry_indices)
            )
        row_slices = list(map(slice, starts.tolist(), stops.tolist()))
        terms = np.concatenate([self.terms[row_slice] for row_slice in row_slices])
        return Rows(
            offsets,
            terms,
            np.concatenate([self.counts[row_slice] for row_slice in row_slices]),
        )


@dataclass(frozen=True)
class BlockMaxIndex(Rows):
    """Sparse rows together with their posting lists and block maxima.

    Attributes:
        starts: The offset of each term's posting list in ``holders`` (row IDs) and ``held``
            (term counts).
        places: Each term's row index in ``maxima``, which holds one byte per block; -1 for a short
            posting list.
    """

    starts: np.ndarray
    holders: np.ndarray
    held: np.ndarray
    places: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(cls, rows: Rows, n_terms: int) -> "BlockMaxIndex":
        """Build the inverted index. Upper bounds are tightest when the rows are sorted by norm."""
        doc_freqs = np.zeros(n_terms, np.int64)
        for _, terms, _ in rows.chunks():
            doc_freqs += np.bincount(terms, minlength=n_terms)
        starts = lengths_to_offsets(doc_freqs)
        is_long = doc_freqs > _SHORT_POSTING_LIST_LENGTH
        maxima_rows = np.where(is_long, is_long.cumsum() - 1, -1).astype(np.int32)
        n_blocks = np.int64(_count_blocks(len(rows)))
        maxima = np.zeros(is_long.sum() * n_blocks, np.uint8)
        posting_rows = np.empty(len(rows.terms), np.min_scalar_type(len(rows)))
        posting_counts = np.empty_like(rows.counts)
        write_offsets = starts[:-1].copy()
        for row_ids, terms, counts in rows.chunks():
            order = np.argsort(terms, kind="stable")
            unique_terms, chunk_doc_freqs = np.unique(terms, return_counts=True)
            positions = ranges(write_offsets[unique_terms], chunk_doc_freqs)
            posting_rows[positions], posting_counts[positions] = (
                row_ids[order],
                counts[order],
            )
            write_offsets[unique_terms] += chunk_doc_freqs
            has_maxima = is_long[terms]
            maxima_indices = (
                maxima_rows[terms[has_maxima]] * n_blocks
                + row_ids[has_maxima] // BLOCK_ROWS
            )
            quantised_tf = np.ceil(
                sublinear_tf(counts[has_maxima]) / _BLOCK_MAX_STEP
            ).astype(np.uint8)
            np.maximum.at(maxima, maxima_indices, quantised_tf)
        return cls(
            rows.offsets,
            rows.terms,
            rows.counts,
            starts,
            posting_rows,
            posting_counts,
            maxima_rows,
            maxima,
        )


class BlockMaxSearcher:
    """Runs top-k queries against an index with a fixed term weighting.

    Args:
        norms: Each row's L2 norm under that weighting. Rows with a norm of 0 are never returned.

    Attributes:
        blocks_opened, blocks_closed: Cumulative counts of scanned and skipped blocks.
    """

    def __init__(self, index: BlockMaxIndex, norms: np.ndarray) -> None:
        self.index = index
        self.blocks_opened = 0
        self.blocks_closed = 0
        self._maxima = index.maxima.reshape(-1, _count_blocks(len(index)))
        self._inverse_norms = np.zeros(_count_blocks(len(index)) * BLOCK_ROWS)
        self._inverse_norms[: len(index)] = 1 / np.where(norms > 0, norms, np.inf)
        self._block_scales = (
            self._inverse_norms.reshape(-1, BLOCK_ROWS).max(axis=1) * _BLOCK_MAX_STEP
        )
        self._damped = sublinear_tf(
            np.arange(int(index.counts.max(initial=0)) + 1).clip(1)
        )
        self._query = np.zeros(len(index.places))

    def nearest(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        scales: np.ndarray,
        k: int,
        min_score: float = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row IDs and cosine similarities for a superset of the top ``k``, including ties.

        Only rows that share a term with the query are considered.

        Args:
            weights: The components of the unit query vector, aligned with ``terms`` and ``scales``.
            min_score: A similarity already reached by ``k`` rows outside this index, so that
                lower-scoring rows can be pruned.
        """
        index = self.index
        starts = index.starts[terms]
        maxima_rows = index.places[terms]
        doc_freqs = index.starts[terms + 1] - starts
        squared_weights = weights * weights
        read_costs = doc_freqs * (maxima_rows >= 0)
        order = (read_costs / squared_weights).argsort()
        starts = starts[order]
        maxima_rows = maxima_rows[order]
        doc_freqs = doc_freqs[order]
        terms = terms[order]
        squared_weights = squared_weights[order]
        scaled_weights = (weights * scales)[order]

        scores = np.zeros(len(self._inverse_norms))
        cumulative_costs = read_costs[order].cumsum()
        n_read, budget = 0, _FIRST_POSTINGS
        while True:
            batch = slice(
                n_read, n_read := cumulative_costs.searchsorted(budget, "right")
            )
            self._read_lists(
                starts[batch], doc_freqs[batch], scaled_weights[batch], scores
            )
            upper_bounds = self._block_gains(
                maxima_rows[n_read:], scaled_weights[n_read:]
            )
            # Rows are unit vectors, so the norm of the unread query terms bounds the remaining score.
            np.minimum(
                upper_bounds, squared_weights[n_read:].sum() ** 0.5, out=upper_bounds
            )
            n_scanned_blocks, candidates = self._in_reach(
                scores, upper_bounds, k, min_score
            )
            budget *= 4
            n_entries = (
                index.offsets[candidates + 1] - index.offsets[candidates]
            ).sum()
            if n_read == len(terms) or n_entries * (
                len(candidates) - k
            ) <= 2 * budget * len(candidates):
                break
        self.blocks_opened += n_scanned_blocks
        self.blocks_closed += len(upper_bounds) - n_scanned_blocks
        is_exact = n_read == len(terms) or not len(candidates)
        cosines = (
            scores[candidates]
            if is_exact
            else self._cosines(candidates, terms, scaled_weights)
        )
        return candidates[cosines > 0], cosines[cosines > 0].round(SCORE_DECIMALS)

    def _read_lists(
        self,
        starts: np.ndarray,
        doc_freqs: np.ndarray,
        scaled_weights: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        postings = ranges(starts, doc_freqs)
        products = scaled_weights.repeat(doc_freqs)
        products *= self._damped.take(self.index.held.take(postings), mode="wrap")
        sums = np.bincount(self.index.holders.take(postings), products, len(scores))
        scores += sums * self._inverse_norms

    def _block_gains(
        self, maxima_rows: np.ndarray, scaled_weights: np.ndarray
    ) -> np.ndarray:
        """Return a per-block upper bound on what the given posting lists add to a row's score.

        The sum is computed in single precision, with a margin for underflow and rounding error.
        """
        max_weight = scaled_weights.max(initial=np.finfo(float).tiny)
        relative_weights = np.maximum(scaled_weights / max_weight, 1e-30).astype(
            np.float32
        )
        sums = relative_weights @ self._maxima.take(maxima_rows, axis=0).astype(
            np.float32
        )
        return (
            sums
            * self._block_scales
            * (max_weight * (1 + (len(maxima_rows) + 1) * 2.0**-22))
        )

    def _in_reach(
        self, scores: np.ndarray, upper_bounds: np.ndarray, k: int, min_score: float
    ) -> tuple[int, np.ndarray]:
        """Return the number of blocks that may contain a top-k row, and the candidate row IDs."""
        scores_by_block = scores.reshape(-1, BLOCK_ROWS)
        block_max_scores = scores_by_block.max(axis=1)
        kth_block_score = _kth_largest(block_max_scores, k)
        lower_bound = max(
            _kth_largest(scores[scores > kth_block_score], k),
            kth_block_score,
            min_score,
        )
        threshold = max(lower_bound - 2 * 10.0**-SCORE_DECIMALS, 0)
        block_ids = np.flatnonzero(block_max_scores + upper_bounds > threshold)
        flat_indices = np.flatnonzero(
            scores_by_block[block_ids] > threshold - upper_bounds[block_ids, None]
        )
        row_ids = (
            block_ids[flat_indices // BLOCK_ROWS] * BLOCK_ROWS
            + flat_indices % BLOCK_ROWS
        )
        return len(block_ids), row_ids[self._inverse_norms[row_ids] > 0]

    def _cosines(
        self, row_ids: np.ndarray, terms: np.ndarray, scaled_weights: np.ndarray
    ) -> np.ndarray:
        candidate_rows = self.index.take(row_ids)
        self._query[terms] = scaled_weights
        products = self._query.take(candidate_rows.terms, mode="wrap")
        products *= self._damped.take(candidate_rows.counts, mode="wrap")
        self._query[terms] = 0
        return (
            np.add.reduceat(products, candidate_rows.offsets[:-1])
            * self._inverse_norms[row_ids]
        )


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts, dtype=np.float64)


def _count_blocks(n_rows: int) -> int:
    return max(-(-n_rows // BLOCK_ROWS), 1)


def _kth_largest(scores: np.ndarray, k: int) -> float:
    """Return the k-th largest score, or 0 if there are fewer than ``k`` scores."""
    return np.sort(scores)[-k] if len(scores) >= k else 0.0
