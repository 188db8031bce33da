import re
from functools import cache, partial

import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from lossbook.llm import queries, words, workers
from lossbook.llm.frames import WORD_PATTERN
from lossbook.llm.token_counts import LongestMatchAutomaton, WordPieces, count_tokens
from tests.llm.corpus import create_documents_df

PIECE_SET_STRATEGY = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=25)


def greedy_count(vocabulary: WordPieces, word: str) -> int:
    """Count tokens by brute-force greedy longest match, or return 0 if tokenization fails."""
    count = 0
    while word:
        pieces = vocabulary.continuing if count else vocabulary.opening
        length = max((n for n in range(1, 20) if word[:n] in pieces), default=0)
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


@settings(database=None, deadline=None, max_examples=400)
@given(
    PIECE_SET_STRATEGY,
    PIECE_SET_STRATEGY,
    st.lists(st.text("abc", max_size=14), min_size=10),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, texts
):
    vocabulary = WordPieces(initial_pieces | {"a"}, continuation_pieces | {"a", "b"})
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.count, texts)) == [
        greedy_count(vocabulary, text) for text in texts
    ]


def test_edge_case_token_counts_match_greedy_reference(
    odd_documents, no_documents, piece_model_file
):
    vocabulary = WordPieces.from_sentencepiece(piece_model_file)
    rows = count_tokens(odd_documents, vocabulary).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        counts = [
            greedy_count(vocabulary, word)
            for word in re.findall(WORD_PATTERN, row.text or "")
        ]
        expected = (len(counts), sum(counts) + counts.count(0), counts.count(0))
        assert (row.n_words, row.n_tokens, row.n_unknown) == expected
    assert count_tokens(no_documents, vocabulary).isEmpty()


def test_corpus_token_counts_match_greedy_reference(spark, tiny_dir, piece_model_file):
    cached_greedy_count = cache(
        partial(greedy_count, WordPieces.from_sentencepiece(piece_model_file))
    )
    expected = set()
    for row in pd.read_parquet(f"{tiny_dir}/documents.parquet").itertuples():
        counts = list(map(cached_greedy_count, re.findall(WORD_PATTERN, row.text)))
        expected.add(
            (row.doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    assert sorted(queries.word_piece_counts(spark, tiny_dir).collect()) == sorted(
        expected
    )


def test_token_counts_match_bert_tokenizer(spark, tmp_path):
    tokens = (
        "[UNK] un una ##aff ##able ##a ##ff ##b runn run ##ning ##s , ' # s".split()
    )
    (tmp_path / "vocab.txt").write_text("\n".join(tokens) + "\n")
    bert = Tokenizer(
        models.WordPiece.from_file(str(tmp_path / "vocab.txt"), unk_token="[UNK]")
    )
    bert.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = ["unaffable runs, running", "run's ##s un¿able?", "unab unabl", ""]
    vocabulary = WordPieces.from_text_file(str(tmp_path / "vocab.txt"))
    rows = count_tokens(
        create_documents_df(spark, [*enumerate(texts)]), vocabulary, True
    ).collect()
    assert [row.n_tokens for row in rows] == [len(bert.encode(text)) for text in texts]


def test_word_cache_evicts_oldest_entries_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(words, "CACHE_BYTES", pa.array(["aa", "bb"]).nbytes)
    cache_misses = []

    def to_upper(missing_words):
        cache_misses.extend(missing_words)
        return pa.array([word.upper() for word in missing_words], pa.string())

    word_cache = words.WordCache(to_upper)
    for batch in ("aa bb", "cc aa", "dd", "cc bb aa"):
        assert word_cache(pa.array(batch.split())).to_pylist() == batch.upper().split()
    assert cache_misses == ["aa", "bb", "cc", "dd", "bb", "aa"]


def test_slices_cover_batch_in_order_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 10)
    texts = pa.array(["abcde", None, "fghij", "k" * 30, "", "lmnop"])
    chunks = [
        texts[text_slice].to_pylist() for text_slice in workers.iter_text_slices(texts)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()
    assert not list(workers.iter_text_slices(texts[:0]))
