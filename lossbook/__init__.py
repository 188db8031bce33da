"""Insurance analytics on Spark: from raw feeds to tested loss ratio and claim marts."""

from lossbook.models.book import Book
from lossbook.settings import Settings
from lossbook.sources.feeds import Feeds
from lossbook.sources.tables import Warehouse

__all__ = ["Book", "Feeds", "Settings", "Warehouse"]
