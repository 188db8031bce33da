"""Jobs exposed as queries over a ``Source``. Each starts from an empty scratch warehouse.

Queries about scheduled runs replay the runs for the last months of the reporting year: each
earlier run reads only the rows loaded by its run date, and the final run reads all rows.
"""

import uuid
from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.models.book import Book, Source
from lossbook.models.claims import PROCESSED_AT
from lossbook.models.lineage import TABLE_INPUTS
from lossbook.operators.grids import create_literal_df, union_by_name
from lossbook.quality import suites
from lossbook.quality.checks import WARN
from lossbook.session import SHUFFLE_CLEANUP_CONF, session_defaults, run_concurrently
from lossbook.sources.csv_files import read_records
from lossbook.sources.schemas import FILE_LINES_SCHEMA, VERSIONED_FEEDS
from lossbook.sources.tables import Warehouse
from lossbook.storage import ScratchFolder, checkpoint

# The quality gates of a strict build by layer, each with its upstream checks, which only warn.
_FEED_CHECKS = (*suites.POLICY_FEED_CHECKS, *suites.TRANSACTION_FEED_CHECKS)
CHECKS_BY_LAYER = {
    "staging": (),
    "intermediate": _FEED_CHECKS,
    "marts": (*_FEED_CHECKS, *suites.INTERMEDIATE_CHECKS),
}


def _iter_month_end_books(book: Book, num_runs: int) -> Iterator[Book]:
    """Iterate over the book as of each of the last ``num_runs`` month-end runs, oldest first."""
    books = [book]
    while len(books) < num_runs:
        month_end = books[-1].settings.as_of.replace(day=1) - timedelta(days=1)
        books.append(book.as_seen_on(month_end))
    return reversed(books)
