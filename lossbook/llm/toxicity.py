"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine.

Every term in the examples is indexed, in block-max shards on shared storage. Toxicity depends on a
few words, which would be outweighed by those that reflect topic and language, so each term is also
weighted by its association with the label (Debole and Sebastiani, 2003). No weight is zero: texts
sharing any term can be neighbours, and out-of-vocabulary words lower similarity to every example.

Cosine similarity cannot distinguish one isolated term in a long text from many in a short one, so
the votes are calibrated together with the two magnitudes it ignores: vector norm and text length.
A text with exactly the same term counts as a neighbour takes that neighbour's label.
"""

import uuid
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lossbook.llm.example_index import (
    ExampleIndex,
    ExampleShard,
    WeightedVectors,
    example_fold,
    index_examples,
)
from lossbook.llm.frames import deterministic_uniform, whole_text, with_struct_fields
from lossbook.llm.shards import ShardStore
from lossbook.llm.terms import TermWeighting
from lossbook.llm.training import (
    fit_logistic,
    sample_labelled_examples,
    load_arrays,
    logit,
    save_arrays,
    sigmoid,
)
from lossbook.llm.words import group_into_lists, to_struct_array
from lossbook.llm.workers import apply_to_texts, iter_equal_runs, iter_row_slices
from lossbook.storage import SharedPath, scratch_space

_PREDICTION_SCHEMA = (
    "score double, terms array<string>, "
    "neighbours array<struct<doc_id: long, similarity: double, toxic: boolean>>"
)
_PREDICTORS = ("vote", "weight", "length")
# Weight of the base-rate prior in the vote. A neighbour's weight is at most 1.
_PRIOR_WEIGHT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN toxicity classifier: an index of labelled examples and a score calibration.

    Attributes:
        neighbours: Number of nearest neighbours that vote.
        calibration: Intercept and coefficients mapping ``predictors`` to the score's log-odds.
    """

    index: ExampleIndex
    neighbours: int
    calibration: tuple[float, ...] = (0.0, 1.0, 0.0, 0.0)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        vectors = self.index.vectors(texts)
        near = self.index.nearest(vectors, self.neighbours)
        matrix = vectors.matrix
        predictors = self.predictors(texts, vectors, near)
        scores = sigmoid(self.calibration[0] + predictors @ self.calibration[1:])
        # The calibration is fitted on held-out texts, so exact matches in the index override it.
        scores = _compute_vote_share(near, near["is_copy"], scores)
        is_toxic_term = vectors.association[matrix.terms] >= 0.5
        toxic_terms = pa.table(
            {
                "text": matrix.rows[is_toxic_term],
                "term": vectors.terms.take(matrix.terms[is_toxic_term]),
            }
        ).sort_by([("text", "ascending"), ("term", "ascending")])
        matches = to_struct_array(
            doc_id=near["doc_id"], similarity=near["similarity"], toxic=near["label"]
        )
        return to_struct_array(
            score=scores,
            terms=group_into_lists(
                len(texts),
                matrix.rows[is_toxic_term],
                toxic_terms["term"].combine_chunks(),
            ),
            neighbours=group_into_lists(len(texts), near["text"], matches),
        )

    def predictors(
        self, texts: pa.Array, vectors: WeightedVectors, near: np.ndarray
    ) -> np.ndarray:
        """Return log-scale features for each text: toxic vote share, vector norm and text length.

        Votes are weighted by squared cosine similarity. The vote and length features are damped
        when the norm is small, since cosine similarity is just as high for low-weight terms.
        """
        prior = np.full(len(texts), self.index.weighting.base_rate)
        votes = _compute_vote_share(near, near["similarity"] ** 2, prior)
        damping = np.tanh(vectors.lengths)
        char_counts = pc.utf8_length(texts).to_numpy()
        columns = (
            logit(votes) * damping,
            np.log1p(vectors.lengths),
            np.log1p(char_counts) * damping,
        )
        return np.column_stack(columns)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file, so later documents can be scored without refitting.

        The shards are written first, to a sibling directory prefixed with the file's name.
        """
        model_file = SharedPath(spark, path)
        suffix = f".{uuid.uuid4().hex}"
        if model_file.exists():
            raise FileExistsError(path)
        index = self.index.copied_to(spark, model_file.qualified() + suffix)
        save_arrays(
            spark,
            path,
            "toxicity",
            shard_suffix=suffix,
            shards=index.shards.count,
            weighting=astuple(index.weighting),
            neighbours=self.neighbours,
            calibration=self.calibration,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        arrays = load_arrays(spark, path, "toxicity")
        if "shards" not in arrays:
            raise ValueError(f"{path} is of an earlier layout; fit the model again")
        shard_dir = SharedPath(spark, path).qualified() + str(arrays["shard_suffix"])
        shards = ShardStore(shard_dir, int(arrays["shards"]), ExampleShard)
        index = ExampleIndex(shards, TermWeighting(*arrays["weighting"].tolist()))
        return cls(index, int(arrays["neighbours"]), tuple(arrays["calibration"]))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 10_000,
    midpoint_odds_ratio: float = 10.0,
    calibration_examples: int = 20_000,
    shard_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Index the labelled documents and calibrate their votes with 10-fold cross-validation.

    Inverse document frequencies are computed over all of ``documents``. If there are no toxic
    examples, or no labels at all, the model scores every text below 0.5.

    Indexing and the calibration searches run on the executors; the driver collects only three
    features and a label per example. The index lasts only as long as the session unless the model
    is saved.

    Args:
        labels: ``doc_id`` and ``toxic``; see ``sample_labelled_examples`` for null and duplicate
            handling.
        neighbours: Number of nearest neighbours that vote.
        max_examples: Maximum number of labelled rows to fit on.
        midpoint_odds_ratio: Odds ratio with the label at which a term gets half weight.
        calibration_examples: Approximate cap on the examples used for calibration, which are
            sampled by hash. Each is searched against the whole index.
        shard_bytes: Bytes of example text per shard. Bounds per-task memory regardless of the
            number and length of the examples, and does not affect the result.
    """
    if min(neighbours, calibration_examples) < 1:
        raise ValueError("neighbours and calibration_examples must be positive")
    with scratch_space(documents.sparkSession) as scratch:
        examples = sample_labelled_examples(
            documents, labels, "toxic", max_examples, scratch
        )
        examples, corpus = scratch.hold(examples), documents.select(
            whole_text().alias("text")
        )
        index = index_examples(
            examples, corpus, midpoint_odds_ratio, shard_bytes, scratch
        )
        fraction = calibration_examples / max(examples.count(), 1)
        calibration_df = examples.filter(
            deterministic_uniform("text", "doc_id") < fraction
        )
        return _calibrate(ToxicityModel(index, neighbours), calibration_df)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score``, supporting evidence and a ``kept`` flag (``score < threshold``).

    The score estimates the probability that the full text is toxic, and depends only on the text.
    The evidence is ``neighbours``, nearest first with ties broken by the smaller ``doc_id``, and
    ``terms``, the terms with at least half weight. Lower-weight terms affect the score but are not
    listed. A null or empty text has no terms.

    Rows are scored independently, without a shuffle, so duplicate rows get the same result.
    Existing columns with the same names are overwritten, and empty input gives empty output.
    """
    prediction = apply_to_texts(
        documents.sparkSession, model, whole_text(), _PREDICTION_SCHEMA
    )
    return with_struct_fields(documents, prediction).withColumn(
        "kept", col("score") < threshold
    )


def _compute_vote_share(
    near: np.ndarray, weights: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Return each text's weighted share of toxic neighbour votes, smoothed towards its prior."""
    toxic_weight = np.bincount(near["text"], weights * near["label"], len(priors))
    total_weight = np.bincount(near["text"], weights, len(priors))
    return (toxic_weight + _PRIOR_WEIGHT * priors) / (total_weight + _PRIOR_WEIGHT)


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the calibration out of fold, excluding each example's fold from the index and weights."""
    folds_df = examples.withColumn("fold", example_fold()).sortWithinPartitions("fold")
    schema = ", ".join(f"{name} double" for name in _PREDICTORS) + ", label boolean"
    table = folds_df.mapInArrow(partial(_predict_out_of_fold, model), schema).toArrow()
    if not len(table):
        return replace(
            model, calibration=(logit(model.index.weighting.base_rate), 0.0, 0.0, 0.0)
        )
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    predictors = np.column_stack([table[name].to_numpy() for name in _PREDICTORS])
    coefficients = fit_logistic(predictors, table["label"].to_numpy(), ridge=0.1)
    return replace(model, calibration=tuple(coefficients))


def _predict_out_of_fold(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches):
        folds = batch["fold"].to_numpy()
        for start, stop in iter_equal_runs(folds):
            index = replace(model.index, fold=folds[start])
            texts = batch["text"][start:stop].cast(pa.string())
            vectors = index.vectors(texts)
            predictors = model.predictors(
                texts, vectors, index.nearest(vectors, model.neighbours)
            )
            yield pa.record_batch(
                [*predictors.T, batch["label"][start:stop]], [*_PREDICTORS, "label"]
            )
