import pytest

from lossbook.llm import queries
from lossbook.storage import checkpoint
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return ``edge_case_rows`` split across several files, plus columns with conflicting names."""
    return checkpoint(
        with_conflicting_columns(
            create_documents_df(spark, edge_case_rows())
        ).repartition(3)
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return checkpoint(create_documents_df(spark, []))


@pytest.fixture(scope="session")
def piece_model_file() -> str:
    return queries.tokenizer_path(queries.PIECE_MODEL)
