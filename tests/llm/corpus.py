"""Small test corpora. All texts are synthetic, and some are deliberately corrupt."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept key row added ids n_tokens n_words fingerprint identity document leads evidence "
    "probability topic weight label digest partition salt n_rows _route _original odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "  leading and trailing\n\n",
    "Ünïcode İs ſtrange: é ́x 漢字 😀 a b c d \x1ce\x00f\x85g",
    "<|endoftext|> </s> it's 1,024.5 <0x41>",
    "a" * 5000,
    "x" + " " * 70 + "y",
]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo the of in an".split()

    def generate_sentence() -> str:
        words = (
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(10)
        )
        return " ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"])

    return "".join(generate_sentence() for _ in range(num_words // 10)).strip()


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-(2**63), generate_text(1, 70_000), None, "books"),
        (2**63 - 1, generate_text(2), "de", None),
    ]
    rows += [(50, generate_text(3), "en", "web")] * 3 + [
        (50, generate_text(4), "en", "web")
    ]
    return [*rows, (None, generate_text(5), "en", "web"), (None, None, None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )
