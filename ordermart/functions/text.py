"""Text formatting checks for the exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.columns import ColumnOrName, as_column

# `trim` removes only plain spaces; this also covers tabs, line breaks and non-breaking spaces.
_OUTER_WHITE_SPACE = r"(?U)\A\s|\s\z"


def is_untidy(text: ColumnOrName) -> Column:
    """Check whether text is null, is not lowercase, or has leading or trailing whitespace."""
    text = as_column(text)
    return text.isNull() | (text != F.lower(text)) | text.rlike(_OUTER_WHITE_SPACE)
