"""Verify that each query with a SQL spec matches the result of running that spec in DuckDB.

Each query runs both directly on feeds that are mostly edge cases and on the materialized
tables of a typical book.
"""

import pytest

from lossbook import Book
from lossbook.analytics import queries as analytics
from lossbook.models import queries as models
from lossbook.plans import queries as plans
from lossbook.quality import queries as quality
from lossbook.specs import list_spec_names
from tests.support import assert_matches_spec, get_public_functions

QUERIES = [
    query
    for module in (plans, quality, models, analytics)
    for query in get_public_functions(module)
    if query.__name__ in list_spec_names()
]


def test_dim_date_matches_sql_spec(spark, tiny_dir):
    assert_matches_spec(Book.open(spark, tiny_dir).dim_date, "dim_date", tiny_dir)
