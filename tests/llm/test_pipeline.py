from collections import Counter

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lossbook.storage import checkpoint

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
*SELECTING_STAGES, ENCODING_STAGE = (stage for _, stage in corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages_end_to_end(spark, large_dir, piece_model_file):
    documents_pdf = pd.read_parquet(f"{large_dir}/documents.parquet")
    result_pdf = corpus_pipeline.run(spark, large_dir).toPandas().merge(documents_pdf)
    labelled_pdf = result_pdf.merge(pd.read_parquet(f"{large_dir}/labels.parquet"))
    assert labelled_pdf.toxic.mean() < 0.005 and labelled_pdf.quality.mean() > 0.995
    assert result_pdf.doc_id.is_unique and result_pdf.text.str.lower().is_unique
    assert 0.25 < len(result_pdf) / len(documents_pdf) < 0.45
    assert (result_pdf.lang == "en").mean() < (documents_pdf.lang == "en").mean() - 0.05
    processor = SentencePieceProcessor(model_file=piece_model_file)
    assert list(map(list, result_pdf.ids)) == processor.encode(list(result_pdf.text))


@pytest.mark.parametrize("stage", SELECTING_STAGES, ids=STAGE_NAMES[:-1])
def test_filter_stage_preserves_schema_and_returns_subset_of_rows(
    spark, tiny_dir, odd_documents, stage
):
    filtered_df = checkpoint(stage(spark, odd_documents, tiny_dir))
    assert filtered_df.schema == odd_documents.schema
    assert (
        Counter() < Counter(filtered_df.collect()) <= Counter(odd_documents.collect())
    )


def test_encoding_stage_encodes_all_edge_case_documents(spark, tiny_dir, odd_documents):
    encoded_df = checkpoint(ENCODING_STAGE(spark, odd_documents, tiny_dir))
    assert (
        encoded_df.where("round_trip and n_tokens = size(ids)").count()
        == odd_documents.count()
    )


def test_all_stages_handle_empty_input(spark, tiny_dir, no_documents):
    for _, stage in corpus_pipeline.STAGES:
        assert checkpoint(stage(spark, no_documents, tiny_dir)).isEmpty()
