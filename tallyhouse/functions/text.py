"""String normalization for labels and names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim, upper


def normalize_text(label: Column) -> Column:
    """Trim surrounding spaces and convert to Unicode uppercase. Other whitespace is preserved."""
    return upper(trim(label))


def fold_ascii(text: Column) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters only."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)
