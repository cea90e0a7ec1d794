"""Date parsing for the two layouts found in the raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from caskflow.functions.text import clean_text

# Accepted date layouts: ISO and US month/day/year; anything else is NULL.
ISO, US = "yyyy-MM-dd", "M/d/yyyy"
# Texts that a plain cast reads as the ISO layout does, many times faster.
PLAIN_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(col: Column, source_type: DataType | None = None) -> Column:
    """Trimmed ``yyyy-MM-dd`` or ``M/d/yyyy`` text naming a real calendar date,
    else NULL (the parser is strict: ``2024-02-30`` or ``2024-1-5`` fail).
    Columns that are already dates or timestamps are cut to the day."""
    if isinstance(source_type, DateType):
        return col
    if isinstance(source_type, (TimestampType, TimestampNTZType)):
        return F.to_date(col)
    text = clean_text(col)
    return F.when(text.rlike(PLAIN_ISO), text.try_cast("date")).when(
        text.contains("/"), F.try_to_date(text, US)).otherwise(F.try_to_date(text, ISO))
