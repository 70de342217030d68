"""Numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_to_money(text: Column) -> Column:
    """Trimmed text read as an exact decimal, rounded half away from zero to
    two places; empty text, null a non-number or a number too large for money gives null."""
    exact = F.trim(text).try_cast("decimal(38,18)")
    return F.round(exact, 2).try_cast("decimal(18,2)")
