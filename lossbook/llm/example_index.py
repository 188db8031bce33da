"""Sharded block-max index of labelled examples, built and searched on the executors.

1. The examples are partitioned into shards of bounded size, and one task counts each shard's terms.
2. Spark aggregates each term's label counts across shards and its corpus-wide document frequency.
3. One task per shard builds the inverted index and stores it with those aggregates.

A search scans the shards sequentially and merges their nearest neighbours, so the query texts are
never shuffled. Each example belongs to one of ``NUM_FOLDS`` folds, and the index can be queried
with one fold held out.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, pmod, xxhash64

from lossbook.llm.block_max import BlockMaxIndex, Rows, BlockMaxSearcher, sublinear_tf
from lossbook.llm.shards import Arrays, ShardStore, assign_shards
from lossbook.llm.terms import TermCounts, TermWeighting, count_terms
from lossbook.llm.words import (
    to_int_lists,
    downcast_unsigned,
    lengths_to_offsets,
    find_vocabulary_indices,
)
from lossbook.llm.workers import free_kernel_caches, prepare_workers, iter_row_slices
from lossbook.storage import ScratchFolder

NUM_FOLDS = 10
# Sentinel value meaning that no fold is held out.
NO_FOLD = NUM_FOLDS

# A term's ``tallies`` count the examples containing it: a (negative, positive) pair for each fold.
_NUM_COUNT_COLUMNS = 2 * NUM_FOLDS
_NEIGHBOUR_DTYPE = np.dtype(
    {
        "names": ["text", "doc_id", "similarity", "label", "is_copy"],
        "formats": [np.int64, np.int64, float, bool, bool],
    }
)


@dataclass(frozen=True)
class WeightedVectors:
    """Sparse weighted term vectors for a batch of texts.

    Attributes:
        association, scales: Each term's label association weight, and that weight times its IDF.
        weights: The L2-normalised weight of each entry of ``matrix``.
        lengths: The L2 norm of each text's vector before normalisation.
        places: For each shard, the vocabulary index of each of ``terms``, or -1 if absent.
    """

    matrix: TermCounts
    terms: pa.Array
    association: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    places: list[np.ndarray]


class ExampleShard:
    """One shard of examples, with its inverted index and corpus-wide term statistics."""

    def __init__(self, arrays: Arrays) -> None:
        self.index = BlockMaxIndex(
            *(arrays[field.name] for field in fields(BlockMaxIndex))
        )
        self.vocabulary = arrays["vocabulary"]
        self.texts = arrays["texts"]
        self.doc_ids = arrays["doc_ids"]
        self.labels = arrays["labels"]
        self.tallies = arrays["tallies"].reshape(-1, _NUM_COUNT_COLUMNS)
        self._norms = arrays["norms"].reshape(NUM_FOLDS + 1, -1)
        self._searches: dict[int, BlockMaxSearcher] = {}

    def search(self, fold: int = NO_FOLD) -> BlockMaxSearcher:
        if fold not in self._searches:
            self._searches = {fold: BlockMaxSearcher(self.index, self._norms[fold])}
        return self._searches[fold]

    def candidates(
        self,
        vectors: WeightedVectors,
        vocab_indices: np.ndarray,
        k: int,
        thresholds: np.ndarray,
        fold: int,
    ) -> np.ndarray:
        """Return candidates that include each text's top ``k`` at or above its similarity threshold."""
        matrix = vectors.matrix
        searcher = self.search(fold)
        terms = vocab_indices[matrix.terms]
        in_vocab = np.flatnonzero(terms >= 0)
        terms = terms[in_vocab].astype(np.intp)
        weights = vectors.weights[in_vocab]
        scales = vectors.scales[matrix.terms[in_vocab]]
        counts = matrix.counts[in_vocab]
        offsets = np.searchsorted(matrix.rows[in_vocab], np.arange(len(thresholds) + 1))
        all_in_vocab = np.diff(offsets) == np.bincount(
            matrix.rows, minlength=len(thresholds)
        )

        results = []
        for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            rows, cosines = searcher.nearest(
                terms[start:end],
                weights[start:end],
                scales[start:end],
                k,
                thresholds[text_idx],
            )
            top_indices = np.lexsort((self.doc_ids[rows], -cosines))[:k]
            results.append(
                (
                    np.full(len(top_indices), text_idx),
                    rows[top_indices],
                    cosines[top_indices],
                )
            )
        text_indices, rows, cosines = map(np.concatenate, zip(*results, strict=True))

        is_duplicate = (cosines == 1) & all_in_vocab[text_indices]
        for i in np.flatnonzero(is_duplicate):
            text_slice = slice(*offsets[text_indices[i] : text_indices[i] + 2])
            is_duplicate[i] = self._holds(
                rows[i : i + 1], terms[text_slice], counts[text_slice]
            )
        columns = (
            text_indices,
            self.doc_ids[rows],
            cosines,
            self.labels[rows],
            is_duplicate,
        )
        return np.rec.fromarrays(columns, _NEIGHBOUR_DTYPE)

    def _holds(self, row: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> bool:
        example = self.index.take(row)
        order = np.argsort(terms)
        return np.array_equal(example.terms, terms[order]) and np.array_equal(
            example.counts, counts[order]
        )


@dataclass(frozen=True)
class ExampleIndex:
    """Handle to the stored shards and their term weighting; a few hundred bytes when pickled.

    Attributes:
        fold: The held-out fold, whose examples are excluded from search results and term weights.
    """

    shards: ShardStore[ExampleShard]
    weighting: TermWeighting
    fold: int = NO_FOLD

    def vectors(self, texts: pa.Array) -> WeightedVectors:
        """Compute TF-IDF vectors, with each term also weighted by its association with the label.

        An out-of-vocabulary term is treated as having no label evidence and appearing in no other text.
        """
        matrix, terms = count_terms(texts)
        (negatives, positives, doc_freqs), indices_by_shard = (
            np.zeros((3, len(terms)), np.int64),
            [],
        )
        for shard in self.shards:
            indices_by_shard.append(
                indices := find_vocabulary_indices(shard.vocabulary, terms).astype(
                    np.int32
                )
            )
            in_vocab = np.flatnonzero(indices >= 0)
            negatives[in_vocab], positives[in_vocab] = _counts_excluding_fold(
                shard.tallies.take(indices[in_vocab], 0), self.fold
            )
            doc_freqs[in_vocab] = shard.texts[indices[in_vocab]]
        association = self.weighting.association(positives, negatives)
        scales = association * self.weighting.inverse_frequency(doc_freqs)
        weights = sublinear_tf(matrix.counts) * scales[matrix.terms]
        norms = np.sqrt(np.bincount(matrix.rows, weights**2, len(texts)))
        weights /= norms[matrix.rows]
        return WeightedVectors(
            matrix, terms, association, scales, weights, norms, indices_by_shard
        )

    def nearest(self, vectors: WeightedVectors, k: int) -> np.ndarray:
        """Return each text's ``k`` nearest examples among those that share a term with it.

        Records are sorted by ``text``, then by descending similarity, with ties broken by the
        smaller id. Each has the example's ``doc_id``, ``similarity`` and ``label``, and an
        ``is_copy`` flag that is true if its term counts are identical to the text's.
        """
        neighbours = np.zeros(0, _NEIGHBOUR_DTYPE)
        thresholds = np.zeros(len(vectors.lengths))
        for shard_id, vocab_indices in enumerate(vectors.places):
            if vocab_indices.max(initial=-1) < 0:
                continue
            candidates = self.shards[shard_id].candidates(
                vectors, vocab_indices, k, thresholds, self.fold
            )
            neighbours = np.concatenate([neighbours, candidates])
            sort_keys = (
                ~neighbours["is_copy"],
                neighbours["doc_id"],
                -neighbours["similarity"],
                neighbours["text"],
            )
            neighbours = neighbours[np.lexsort(sort_keys)]
            rank = (
                1
                + np.arange(len(neighbours))
                - np.searchsorted(neighbours["text"], neighbours["text"])
            )
            thresholds[neighbours["text"][rank == k]] = neighbours["similarity"][
                rank == k
            ]
            neighbours = neighbours[rank <= k]
        return neighbours

    def copied_to(self, spark: SparkSession, folder: str) -> "ExampleIndex":
        """Copy the shards to ``folder`` on the executors and return an index backed by the copy."""
        source = self.shards
        target = ShardStore(folder, self.shards.count, ExampleShard)

        def copy_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id in batch["id"].to_pylist():
                    target.write(shard_id, source.read(shard_id))
                yield batch

        prepare_workers(spark)
        spark.range(source.count).mapInArrow(copy_shards, "id long").count()
        return replace(self, shards=target)


def example_fold() -> Column:
    """Return the fold of each ``sample_labelled_examples`` row, based on a hash of its text."""
    return pmod(xxhash64("text"), lit(NUM_FOLDS)).cast("int")


def index_examples(
    examples_df: DataFrame,
    corpus_df: DataFrame,
    midpoint: float,
    shard_bytes: int,
    scratch: ScratchFolder,
) -> ExampleIndex:
    """Build the index shards in a session-scoped scratch folder.

    Args:
        examples_df: Materialised output of ``sample_labelled_examples``.
        corpus_df: The ``text`` rows used to compute inverse document frequencies.
        midpoint: See ``TermWeighting``.
        shard_bytes: Approximate bytes of text per shard. Does not affect results.
    """
    spark = examples_df.sparkSession
    prepare_workers(spark)
    n_examples, n_positives = examples_df.agg(count("*"), count_if("label")).first()
    sharded_df, n_shards = assign_shards(examples_df, shard_bytes)
    counts_store = ShardStore((scratch / "counts").qualified(), n_shards)

    def count_shard(shard: pa.Table) -> pa.Table:
        return _count_shard_terms(counts_store, shard)

    schema = "shard long, place int, term string, tallies array<int>"
    by_shard = sharded_df.withColumn("fold", example_fold()).groupBy("shard")
    terms_df = scratch.hold(by_shard.applyInArrow(count_shard, schema))
    sum_exprs = (
        F.sum(col("tallies")[i]).cast("int") for i in range(_NUM_COUNT_COLUMNS)
    )
    totals_df = scratch.hold(
        terms_df.groupBy("term").agg(array(*sum_exprs).alias("tallies"))
    )
    positive_count = sum(col("tallies")[i] for i in range(1, _NUM_COUNT_COLUMNS, 2))
    base_rate = (n_positives + 0.5) / (n_examples + 2)
    weighting = TermWeighting(
        corpus_df.count(),
        base_rate,
        totals_df.filter(positive_count > 0).count(),
        midpoint,
    )

    label_counts_df = terms_df.drop("tallies").join(totals_df, "term").drop("term")
    doc_freqs_df = (
        corpus_df.mapInArrow(
            partial(_count_document_frequencies, counts_store),
            "shard long, place long, texts long",
        )
        .groupBy("shard", "place")
        .agg(F.sum("texts").alias("texts"))
    )
    shards = ShardStore(
        ScratchFolder(spark).qualified(), counts_store.count, ExampleShard
    )
    cogrouped = label_counts_df.groupBy("shard").cogroup(doc_freqs_df.groupBy("shard"))
    cogrouped.applyInArrow(
        partial(_build_inverted_index, counts_store, shards, weighting), "shard long"
    ).count()
    return ExampleIndex(shards, weighting)


def _count_shard_terms(counted: ShardStore, examples: pa.Table) -> pa.Table:
    """Write one shard's term counts to ``counted`` and return each term's label counts by fold.

    Terms are sorted by descending document frequency for memory locality during search. The sort
    is a total order, so a retried task writes data consistent with the first attempt's output.
    """
    examples = examples.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    # The empty term never occurs in a text. It ensures that a shard with no words still emits a row.
    row_sizes = []
    chunks = []
    freq_tables = [pa.table({"term": [""], "texts": [0]})]
    for batch in iter_row_slices(examples.to_batches()):
        matrix, terms = count_terms(batch["text"].cast(pa.string()))
        row_sizes.append(np.bincount(matrix.rows, minlength=len(batch)))
        chunks.append((batch, terms, matrix.terms, downcast_unsigned(matrix.counts)))
        freq_tables.append(
            pa.table({"term": terms, "texts": np.bincount(matrix.terms)})
        )
    doc_freqs = (
        pa.concat_tables(freq_tables)
        .group_by("term", False)
        .aggregate([("texts", "sum")])
    )
    sort_keys = [("texts_sum", "descending"), ("term", "ascending")]
    vocabulary = doc_freqs.sort_by(sort_keys)["term"].combine_chunks()

    label_counts = np.zeros(len(vocabulary) * _NUM_COUNT_COLUMNS, np.int32)
    for i, (batch, terms, local_term_ids, counts) in enumerate(chunks):
        row_indices = np.repeat(np.arange(len(batch)), row_sizes[i])
        term_ids = find_vocabulary_indices(vocabulary, terms)[local_term_ids]
        column_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy(
            zero_copy_only=False
        )
        np.add.at(
            label_counts,
            term_ids * _NUM_COUNT_COLUMNS + column_indices[row_indices],
            np.int32(1),
        )
        order = np.argsort(row_indices * len(vocabulary) + term_ids)
        chunks[i] = term_ids[order].astype(np.int32), counts[order]

    shard_id = examples["shard"][0].as_py()
    arrays = {name: examples[name].to_numpy() for name in ("doc_id", "label", "fold")}
    arrays["terms"], arrays["counts"] = map(np.concatenate, zip(*chunks, strict=True))
    offsets = lengths_to_offsets(np.concatenate(row_sizes))
    counted.write(shard_id, arrays | {"offsets": offsets, "vocabulary": vocabulary})
    return pa.table(
        {
            "shard": np.full(len(vocabulary), shard_id),
            "place": np.arange(len(vocabulary), dtype=np.int32),
            "term": vocabulary,
            "tallies": to_int_lists(
                np.full(len(vocabulary), _NUM_COUNT_COLUMNS), label_counts
            ),
        }
    )


def _count_document_frequencies(
    counted: ShardStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's document frequencies for each shard's vocabulary, dropping other terms."""
    freqs_by_shard = [np.zeros(len(shard["vocabulary"]), np.int64) for shard in counted]
    for batch in iter_row_slices(batches):
        matrix, terms = count_terms(batch["text"].cast(pa.string()))
        batch_freqs = np.bincount(matrix.terms, minlength=len(terms))
        for shard, shard_freqs in zip(counted, freqs_by_shard, strict=True):
            indices = find_vocabulary_indices(shard["vocabulary"], terms)
            shard_freqs[indices[indices >= 0]] += batch_freqs[indices >= 0]
    for shard, shard_freqs in enumerate(freqs_by_shard):
        indices = np.flatnonzero(shard_freqs)
        columns = {
            "shard": np.full(len(indices), shard),
            "place": indices,
            "texts": shard_freqs[indices],
        }
        yield pa.record_batch(columns)


def _build_inverted_index(
    counted: ShardStore,
    shards: ShardStore,
    weighting: TermWeighting,
    labelled: pa.Table,
    frequencies: pa.Table,
) -> pa.Table:
    """Build and write one shard's inverted index, with its rows sorted by norm."""
    free_kernel_caches()
    shard_id = labelled["shard"][0].as_py()
    shard = counted.read(shard_id)
    rows = Rows(shard["offsets"], shard["terms"], shard["counts"])
    vocabulary = shard["vocabulary"]
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[frequencies["place"].to_numpy()] = frequencies["texts"].to_numpy()
    label_counts = downcast_unsigned(
        pc.list_flatten(labelled["tallies"]).to_numpy()
    ).reshape(-1, _NUM_COUNT_COLUMNS)
    label_counts = label_counts[np.argsort(labelled["place"].to_numpy())]

    idf = weighting.inverse_frequency(doc_freqs)
    norms = np.zeros((NUM_FOLDS + 1, len(rows)))
    for fold in range(NUM_FOLDS + 1):
        negatives, positives = _counts_excluding_fold(label_counts, fold)
        norms[fold] = rows.norms(idf * weighting.association(positives, negatives))
        norms[fold, shard["fold"] == fold] = 0
    order = np.argsort(norms[NO_FOLD], kind="stable")
    arrays = {
        "vocabulary": vocabulary,
        "texts": doc_freqs,
        "tallies": label_counts.reshape(-1),
        "doc_ids": shard["doc_id"][order].astype(np.int64),
        "labels": shard["label"][order],
        "norms": norms[:, order].reshape(-1),
    }
    shards.write(
        shard_id, arrays | vars(BlockMaxIndex.of(rows.take(order), len(vocabulary)))
    )
    return pa.table({"shard": [shard_id]})


def _counts_excluding_fold(label_counts: np.ndarray, fold: int) -> np.ndarray:
    """Return each term's negative and positive example counts, summed over all folds but ``fold``."""
    by_fold = label_counts.reshape(-1, NUM_FOLDS, 2)
    totals = sum(by_fold[:, i].astype(np.int64) for i in range(NUM_FOLDS) if i != fold)
    return totals.T
