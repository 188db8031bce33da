import math
import pickle
import random
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lossbook.llm import queries, shards, toxicity
from lossbook.llm.example_index import NUM_FOLDS
from lossbook.llm.terms import count_terms
from lossbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lossbook.llm.training import sample_labelled_examples
from lossbook.storage import scratch_space
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import make_df

# Made-up insults for the tests.
INSULTS = ["zog", "wug", "jyx"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Return texts by doc ID. Every fifth text is toxic, as are the many duplicates of text 0."""
    rng = random.Random(0)
    texts = {doc_id: generate_text(doc_id, 40) for doc_id in range(300)}
    for doc_id in range(0, 300, 5):
        texts[doc_id] += " " + " ".join(rng.choices(INSULTS, k=rng.randint(1, 5)))
    return texts | {doc_id: texts[0] for doc_id in range(300, 600, 5)}


def fit_toxicity_model(spark, corpus, **options):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 5 == 0)) for n in corpus if not 250 <= n < 300],
    )
    return fit_toxicity(
        create_documents_df(spark, [*corpus.items()]), labels, neighbours=5, **options
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_toxicity_model(spark, corpus)


def test_terms_are_lowercase_tokens_and_their_stems():
    matrix, terms = count_terms(pa.array(["Ça-va? ÇA... winters", "", "--"]))
    assert dict(
        zip(terms.take(matrix.terms).to_pylist(), matrix.counts, strict=True)
    ) == {
        "ça": 2,
        "va": 1,
        "winters": 1,
        "wint*": 1,
        "winte*": 1,
        "winter*": 1,
    }


def get_term_counts(text):
    matrix, terms = count_terms(pa.array([text]))
    return dict(zip(terms.take(matrix.terms).to_pylist(), matrix.counts, strict=True))


def test_only_insults_have_high_association_despite_duplicated_toxic_text(
    corpus, model
):
    vectors = model.index.vectors(pa.array(corpus.values()))
    assert sorted(
        vectors.terms.filter(vectors.association >= 0.5).to_pylist()
    ) == sorted(INSULTS)


def test_indexes_all_example_terms(corpus, model):
    (shard,) = model.index.shards
    assert sorted(shard.doc_ids) == [*range(250)]
    expected = {
        term for doc_id in range(250) for term in get_term_counts(corpus[doc_id])
    }
    assert set(shard.vocabulary.to_pylist()) == expected | {""}
    assert model.index.vectors(pa.array(corpus.values())).scales.min() > 0


def test_small_shards_give_same_predictions_and_are_not_collected_to_driver(
    spark, corpus, model, monkeypatch
):
    collected_columns = []
    to_arrow = type(spark.range(0)).toArrow

    def spy_to_arrow(df):
        collected_columns.append(df.columns)
        return to_arrow(df)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(0)), "toArrow", spy_to_arrow)
        patch.setattr(shards.ShardStore, "read", None)
        sharded_model = fit_toxicity_model(spark, corpus, shard_bytes=10_000)
    assert collected_columns == [["vote", "weight", "length", "label"]]
    assert sharded_model.index.shards.count > 4

    monkeypatch.setattr(shards, "KEPT_BYTES", 0)
    texts = pa.array(corpus.values())
    actual = sharded_model(texts)
    expected = model(texts)
    assert actual.field("neighbours").equals(expected.field("neighbours"))
    assert actual.field("score").to_pylist() == pytest.approx(
        expected.field("score").to_pylist()
    )
    assert len(pickle.dumps(sharded_model)) < 2000


def test_held_out_fold_is_excluded_from_search_and_term_counts(corpus, model):
    texts = pa.array(corpus[doc_id] for doc_id in range(250))
    held_out_ids = []
    for fold in range(NUM_FOLDS):
        index = replace(model.index, fold=fold)
        vectors = index.vectors(texts)
        neighbour_ids = set(index.nearest(vectors, 1)["doc_id"])
        held_out_ids += set(range(250)) - neighbour_ids
        hits = np.array([sum("zog" in corpus[doc_id] for doc_id in neighbour_ids)])
        weight = vectors.association[vectors.terms.to_pylist().index("zog")]
        assert weight == pytest.approx(
            index.weighting.association(hits, 0 * hits)[0], rel=1e-12
        )
    assert sorted(held_out_ids) == [*range(250)]


def test_duplicate_of_rare_toxic_example_matches_it_and_scores_as_toxic(spark, corpus):
    # A made-up insult that shares no words with any other example.
    rare_insult = "Qworp yxxel dräx!"
    texts = corpus | {1000: rare_insult}
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in texts])
    model = fit_toxicity(create_documents_df(spark, [*texts.items()]), labels)
    exact_match, partial_match = model(pa.array([rare_insult, "yxxel"])).to_pylist()
    assert exact_match["neighbours"] == [
        {"doc_id": 1000, "similarity": 1.0, "toxic": True}
    ]
    assert exact_match["score"] > 0.9
    assert [neighbour["doc_id"] for neighbour in partial_match["neighbours"]] == [1000]


def test_example_with_unseen_words_is_not_scored_as_duplicate(corpus, model):
    duplicate_score, extended_score = (
        model(pa.array([corpus[1], corpus[1] + " qworp"])).field("score").to_pylist()
    )
    assert duplicate_score < extended_score / 10


def test_unseen_words_reduce_similarity_to_contained_example(corpus, model):
    unseen_words = " ".join(f"q{i}" for i in range(5000))
    (prediction,) = model(pa.array([f"{corpus[1]} {unseen_words}"])).to_pylist()
    assert prediction["neighbours"][0]["doc_id"] == 1
    assert prediction["neighbours"][0]["similarity"] < 0.9


def test_neighbours_votes_and_scores_match_brute_force(spark, corpus, model):
    doc_freq = Counter(
        term for text in corpus.values() for term in get_term_counts(text)
    )
    label_counts = Counter(
        (t, n % 5 == 0) for n in range(250) for t in get_term_counts(corpus[n])
    )

    @cache
    def term_weight(term):
        hits, misses = (
            np.array([label_counts[term, label]]) for label in (True, False)
        )
        idf = 1 + math.log(
            (1 + len(corpus)) / (1 + (doc_freq[term] if hits + misses else 1))
        )
        return idf * model.index.weighting.association(hits, misses)[0]

    @cache
    def vectorize(text):
        weights = {
            t: (1 + math.log(count)) * term_weight(t)
            for t, count in get_term_counts(text).items()
        }
        return weights, math.hypot(*weights.values())

    def cosine_similarity(text_a, text_b):
        (weights_a, norm_a), (weights_b, norm_b) = vectorize(text_a), vectorize(text_b)
        return (
            sum(w * weights_b.get(t, 0) for t, w in weights_a.items()) / norm_a / norm_b
        )

    texts = [(n, corpus[n] + " unheard of qworp" * (n % 3)) for n in range(250, 300)]
    for row in score_toxicity(create_documents_df(spark, texts), model).collect():
        cosines = {
            n: round(cosine_similarity(row.text, corpus[n]), 9) for n in range(250)
        }
        nearest = sorted(
            (n for n in cosines if cosines[n]), key=lambda n: (-cosines[n], n)
        )[:5]
        assert [neighbour.doc_id for neighbour in row.neighbours] == nearest
        assert [neighbour.similarity for neighbour in row.neighbours] == pytest.approx(
            [cosines[doc_id] for doc_id in nearest]
        )
        toxic_weight = (
            sum(cosines[n] ** 2 for n in nearest if n % 5 == 0) + 0.1 * 50.5 / 252
        )
        vote = toxic_weight / (sum(cosines[n] ** 2 for n in nearest) + 0.1)
        norm = vectorize(row.text)[1]
        confidence = math.tanh(norm)
        log_chars = math.log1p(len(row.text))
        features = [
            1,
            math.log(vote / (1 - vote)) * confidence,
            math.log1p(norm),
            log_chars * confidence,
        ]
        odds = math.exp(np.dot(features, model.calibration))
        assert row.score == pytest.approx(odds / (1 + odds))
        assert row.score == pytest.approx(float(row.doc_id % 5 == 0), abs=0.05)


def test_detects_insult_at_end_of_long_text(spark, model):
    (row,) = score_toxicity(
        create_documents_df(spark, [(1, generate_text(1, 90_000) + " ZOG!")]), model
    ).collect()
    assert (row.kept, row.terms) == (False, ["zog"])


def test_scores_and_keeps_all_edge_case_documents(odd_documents, no_documents, model):
    rows = score_toxicity(odd_documents, model).collect()
    assert len(rows) == odd_documents.count()
    assert all(
        row.kept and 0 < row.score < 0.05 and row.label == "own label" for row in rows
    )
    assert score_toxicity(no_documents, model).isEmpty()


@pytest.mark.parametrize(
    "labels",
    [[], [(3, 0)], [(0, 0), (2, 0)], [(None, 1), (3, None), (4, 0), (50, 0), (99, 1)]],
    ids=["none", "one", "wordless", "odd"],
)
def test_keeps_all_documents_without_toxic_examples(spark, odd_documents, labels):
    model = fit_toxicity(odd_documents, make_df(spark, LABELS_SCHEMA, labels))
    assert score_toxicity(odd_documents, model).where("not kept").isEmpty()


@pytest.mark.parametrize("bound", ["neighbours", "calibration_examples"])
def test_rejects_zero_neighbours_or_calibration_examples(spark, no_documents, bound):
    with pytest.raises(ValueError, match=bound):
        fit_toxicity(no_documents, make_df(spark, LABELS_SCHEMA, []), **{bound: 0})


def test_sampling_caps_examples_and_resolves_duplicate_and_conflicting_labels(
    spark, odd_documents
):
    rows = [
        (50, 1),
        (50, 0),
        (3, 0),
        (3, 0),
        (3, 1),
        (0, 1),
        (1, 0),
        (4, None),
        (None, 1),
    ]
    labels = make_df(spark, LABELS_SCHEMA, rows)
    with scratch_space(spark) as scratch:
        examples = sample_labelled_examples(
            odd_documents, labels, "toxic", 100, scratch
        )
        sampled = sorted((row.doc_id, row.label) for row in examples.collect())
        assert sampled == [(0, True), (1, False), (3, False), (50, True), (50, True)]
        assert (
            sample_labelled_examples(odd_documents, labels, "toxic", 1, scratch).count()
            == 1
        )


def test_sampling_merges_only_duplicates_with_same_label(spark):
    overlapping = {
        doc_id: f"{generate_text(100, 60)}\n{generate_text(doc_id, 40)}"
        for doc_id in range(20)
    }
    original = generate_text(101, 400)
    texts = overlapping | {
        20: original,
        21: original,
        22: f"{original} more",
        23: original,
    }
    documents = create_documents_df(spark, [*texts.items(), (24, overlapping[19])])
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id == 23)) for doc_id in range(25)]
    )
    with scratch_space(spark) as scratch:
        examples = sample_labelled_examples(documents, labels, "toxic", 100, scratch)
        assert sorted(row.doc_id for row in examples.collect()) == [
            *overlapping,
            20,
            23,
        ]


@pytest.fixture(scope="module")
def large_run(spark, large_dir):
    """Return the scores for the largest corpus and the model fitted by the query."""
    models = []

    def spy_score_toxicity(documents, model):
        models.append(model)
        return score_toxicity(documents, model)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "score_toxicity", spy_score_toxicity)
        return queries.toxicity_scores(spark, large_dir).toPandas(), *models


def test_search_prunes_most_index_blocks(large_run, large_dir):
    _, model = large_run
    model(
        pa.array(
            pd.read_parquet(f"{large_dir}/documents.parquet").text[:500], pa.string()
        )
    )
    (shard,) = model.index.shards
    assert shard.search().blocks_closed > 2 * shard.search().blocks_opened > 0


def test_held_out_predictions_are_accurate_and_calibrated(large_run, large_dir):
    scores, _ = large_run
    assert scores.predicted.equals((scores.score >= 0.5).astype("int32"))
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    # Some low-quality documents are labelled toxic but no longer contain any toxic words.
    assert (
        held_out.predicted[(held_out.toxic == 1) & (held_out.quality == 1)].mean()
        > 0.95
    )
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.005
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.01
    languages = pd.read_parquet(
        f"{large_dir}/documents.parquet", columns=["doc_id", "lang"]
    )
    toxic = held_out[(held_out.toxic == 1) & (held_out.quality == 1)].merge(languages)
    recall = toxic.groupby("lang").predicted.mean()
    assert len(recall) == 4 and recall.min() > 0.9


def test_detects_labelled_toxic_documents_in_languages_with_few_examples(
    spark, small_dir
):
    scores = queries.toxicity_scores(spark, small_dir).where("not held_out").toPandas()
    languages = pd.read_parquet(
        f"{small_dir}/documents.parquet", columns=["doc_id", "lang"]
    )
    labelled = scores.merge(pd.read_parquet(f"{small_dir}/labels.parquet")).merge(
        languages
    )
    recall = labelled[labelled.toxic == 1].groupby("lang").predicted.mean()
    assert recall.to_dict() == {"de": 1, "en": 1, "es": 1, "fr": 1}


def test_saved_model_round_trips_and_cannot_be_overwritten(
    spark, corpus, model, tmp_path
):
    model_path = str(tmp_path / "toxicity.npz")
    texts = pa.array(corpus.values())
    model.save(spark, model_path)
    assert ToxicityModel.load(spark, model_path)(texts).equals(model(texts))
    with pytest.raises(FileExistsError):
        model.save(spark, model_path)
