"""Exact top-k inner product search in one shard of vectors, using score-at-a-time evaluation.

Each dimension's postings are grouped into segments by quantised impact, and segments are
processed by descending impact (Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed
Impacts", 2006). A row's accumulator then holds its score, excluding the residual: the part of its
vector that is still unprocessed or was lost to rounding. By Cauchy-Schwarz, the residual
contributes at most its norm times the query's norm. A query terminates early once this bound
prunes all but a few rows from its top k, and the remaining candidates are rescored exactly.

Large-norm vectors, whose products could overflow 64 bits, are searched as downscaled copies, with
bounds that account for the scaling error, and are rescored with arbitrary-precision integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_IMPACT_LEVELS = 32
# A query terminates early once at most this fraction of the shard remains as top-k candidates.
_RESCORE_FRACTION = 1 / 16
# Tolerance for rounding error in the bounds, as a fraction of the maximum possible score.
_BOUND_TOLERANCE = 1e-9
# Up to this L2 norm, no score or partial score can overflow 64 bits.
_MAX_NARROW_NORM = 2.0**30


@dataclass(frozen=True)
class Segment:
    """The rows that share a quantised impact in one dimension."""

    dimension: int
    impact: int
    rows: np.ndarray


@dataclass(frozen=True)
class Tier:
    """The segments between two early-termination checks, and each row's residual norm afterwards."""

    segments: list[Segment]
    unseen: np.ndarray


class ImpactIndex:
    """An impact-ordered index of integer-valued vectors, one per row, sorted by ascending ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self._originals = ids, vectors
        self.vectors, self._blur = _downscale_to_int64(vectors)
        self.tiers = list(_build_tiers(self.vectors))
        self.postings_read = 0
        self._longest = _l2_norms(self.vectors).max(initial=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's position, top-k row ids and scores, in arbitrary query order.

        Rows with the same id as the query are excluded, and ties are broken by the smaller id.
        Queries are processed as a batch, with one accumulator per (row, query) pair.
        """
        original_queries, (queries, query_error) = queries, _downscale_to_int64(
            queries, axis=1
        )
        query_norms = _l2_norms(queries)
        is_scaled = bool(query_error or self._blur)
        # Bounds the gap between the true score, scaled like its two vectors, and their downscaled score.
        error_bounds = query_norms * self._blur + query_error * (
            self._longest + self._blur
        )
        # Rounding at most doubles a component, so no partial score exceeds this.
        max_score = 2 * max(self._longest, 1) * max(query_norms.max(initial=0), 1)
        dtype = np.int32 if max_score < 2**31 else np.int64
        active = np.arange(len(queries))
        accumulators = np.zeros((len(self.ids), len(queries)), dtype)
        for tier in self.tiers:
            weights = np.ascontiguousarray(queries[active].T, dtype)
            for segment in tier.segments:
                accumulators[segment.rows] += (
                    segment.impact * weights[segment.dimension]
                )
                self.postings_read += len(segment.rows) * len(active)

            is_self_match = query_ids[active, None] == self.ids
            scores = np.where(is_self_match, -np.inf, accumulators.T)
            thresholds = (
                self._sure_scores(scores, queries[active], k) - 2 * error_bounds[active]
            )
            scores += query_norms[active, None] * (
                tier.unseen + _BOUND_TOLERANCE * self._longest
            )
            is_candidate = (scores >= thresholds[:, None]) & ~is_self_match
            max_candidates = max(2 * k, _RESCORE_FRACTION * len(self.ids))
            is_done = (is_candidate.sum(axis=1) <= max_candidates) | (
                tier is self.tiers[-1]
            )
            for query_idx, candidate_mask in zip(
                active[is_done], is_candidate[is_done], strict=True
            ):
                rows = np.flatnonzero(candidate_mask)
                yield query_idx, *self._rescored(
                    rows, original_queries[query_idx], k, is_scaled
                )
            active = active[~is_done]
            accumulators = accumulators.compress(~is_done, axis=1)
            if not len(active):
                return

    def _sure_scores(
        self, partial_scores: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score.

        The bound is the minimum exact score of the ``k`` rows with the highest partial scores.
        """
        if len(self.ids) < k:
            return np.full(len(queries), -np.inf)
        top_rows = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
        exact_scores = np.einsum("qkd,qd->qk", self.vectors[top_rows], queries)
        is_self_match = np.isneginf(
            np.take_along_axis(partial_scores, top_rows, axis=1)
        )
        return np.where(is_self_match, -np.inf, exact_scores).min(axis=1)

    def _rescored(
        self, rows: np.ndarray, query: np.ndarray, k: int, is_scaled: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        if is_scaled:
            to_python_int = np.frompyfunc(int, 1, 1)
            scores = to_python_int(self._originals[rows]) @ to_python_int(query)
        else:
            scores = self.vectors[rows] @ query.astype(np.int64)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_indices]], scores[top_indices]


def has_large_norm(vectors: np.ndarray) -> np.ndarray:
    return (
        _l2_norms(vectors.clip(-2 * _MAX_NARROW_NORM, 2 * _MAX_NARROW_NORM))
        > _MAX_NARROW_NORM
    )


def _downscale_to_int64(
    vectors: np.ndarray, axis: int | None = None
) -> tuple[np.ndarray, float]:
    """Return int64 vectors, downscaled if needed, and a bound on the norm of their rounding error.

    All vectors share one power-of-two scale, unless ``axis`` is given to scale each separately.
    """
    if not has_large_norm(vectors).any():
        return vectors.astype(np.int64), 0.0
    max_error = np.sqrt(vectors.shape[1])
    float_vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(
        np.abs(float_vectors).max(axis, keepdims=True) / _MAX_NARROW_NORM * max_error
    )
    return (
        np.rint(np.ldexp(float_vectors, -exponents.clip(0))).astype(np.int64),
        max_error,
    )


def _build_tiers(vectors: np.ndarray) -> Iterator[Tier]:
    """Yield tiers of segments by descending impact, one each time the residual sum of squares halves.

    The first tier extends until less than an eighth of that sum remains, because an earlier
    termination check would rarely succeed.
    """
    step = max(-(-int(np.abs(vectors).max(initial=0)) // _IMPACT_LEVELS), 1)
    levels = ((vectors + step // 2) // step).astype(np.int8)
    residuals = vectors.astype(np.float64)
    remaining, segments = np.sum(residuals**2), []
    target = remaining / 8
    for magnitude in range(_IMPACT_LEVELS, 0, -1):
        for level in (magnitude, -magnitude):
            dimensions, rows = np.nonzero(levels.T == level)
            starts = np.flatnonzero(np.diff(dimensions, prepend=-1))
            for start, end in pairwise([*starts, len(rows)]):
                segments.append(
                    Segment(dimensions[start], level * step, rows[start:end])
                )
            remaining -= np.sum(residuals[rows, dimensions] ** 2)
            residuals[rows, dimensions] -= level * step
        if remaining < target and magnitude > 1:
            yield Tier(segments, _l2_norms(residuals))
            target, segments = remaining / 2, []
    yield Tier(segments, _l2_norms(residuals))


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64, copy=False), axis=1)
