"""String normalization for IDs, codes and names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, upper

from lossbook.functions.columns import ColumnOrName

# Source systems pad fields with spaces and no-break spaces.
PADDING_CHARS = " \N{NO-BREAK SPACE}"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing padding."""
    return btrim(text, lit(PADDING_CHARS))


def clean_code(text: ColumnOrName) -> Column:
    """Normalize a code by trimming it and converting it to uppercase."""
    return upper(trimmed(text))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the string, returning null if the result is empty."""
    return nullif(trimmed(text), lit(""))
