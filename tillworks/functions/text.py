"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName

# The lookbehind keeps matching linear when the text contains a long run of internal whitespace.
_SURROUNDING_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip_white_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(text, _SURROUNDING_WHITE_SPACE, "")


def normalize_code(text: ColumnOrName) -> Column:
    """Normalize a country or category for the warehouse: trim ASCII spaces and uppercase."""
    return F.upper(F.trim(text))
