"""Text normalization, comparison and masking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.values import ColumnOrName

# Suffix appended to the first character of a masked email address.
EMAIL_MASK = "XXX@XXXX.com"


def fold(text: ColumnOrName) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces.

    Accents, leading spaces and other whitespace remain significant. Stored values are not modified.
    """
    return F.lower(F.rtrim(text))


def normalize_constant(text: str) -> str:
    """Apply the same normalization as `fold` to a Python string."""
    return text.rstrip(" ").lower()


def text_equals_any(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals any of the values, ignoring case and trailing spaces."""
    return fold(text).isin([normalize_constant(value) for value in values])


def mask_email(email: ColumnOrName) -> Column:
    """Replace all but the first character with a fixed mask to hide the length and domain. Nulls are preserved."""
    return F.concat(F.substring(email, 1, 1), F.lit(EMAIL_MASK))
