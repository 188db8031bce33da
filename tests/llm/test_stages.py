import pytest
from pyspark.errors import PySparkException

from lossbook.llm.stages import resume_stages, run_stages, get_stage_row_counts
from tests.llm.corpus import create_documents_df


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, [(n, "text") for n in range(12)]).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


def make_filter_stages(*conditions: str) -> list:
    """Build one filter stage per condition, named by its index."""
    return [
        (
            f"stage_{i}",
            lambda spark, df, input_dir, condition=condition: df.filter(condition),
        )
        for i, condition in enumerate(conditions)
    ]


def test_each_stage_consumes_previous_stage_output(spark, folder):
    result_df = run_stages(
        spark,
        make_filter_stages("doc_id % 2 = 0", "doc_id % 3 = 0", "doc_id > 0"),
        folder,
    )
    assert [row.doc_id for row in result_df.collect()] == [6]


def test_resume_after_failure_skips_completed_stages(warehouse, folder):
    failing_condition = "raise_error(string(doc_id)) is null"
    with pytest.raises(PySparkException):
        resume_stages(
            warehouse, make_filter_stages("doc_id % 2 = 0", failing_condition), folder
        )
    retry_stages = make_filter_stages(failing_condition, "doc_id % 3 = 0")
    assert get_stage_row_counts(warehouse, retry_stages, folder).collect() == [
        (1, "stage_0", 12, 6)
    ]
    result_df = resume_stages(warehouse, retry_stages, folder)
    assert sorted(row.doc_id for row in result_df.collect()) == [0, 6]
    assert max(get_stage_row_counts(warehouse, retry_stages, folder).collect()) == (
        2,
        "stage_1",
        6,
        2,
    )


def test_resume_rejects_changed_input_or_stages(warehouse, folder, tiny_dir):
    resume_stages(warehouse, make_filter_stages("true"), folder)
    for stages, input_dir in (
        (make_filter_stages("true"), tiny_dir),
        (make_filter_stages("true", "true"), folder),
    ):
        with pytest.raises(ValueError, match="another input or other stages"):
            resume_stages(warehouse, stages, input_dir)
