"""Text cleaning that matches how the raw exports are padded."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space in Unicode text (what a Python
# ``str.strip()`` removes), derived from the character database.
WHITE_SPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def clean_text(col: Column) -> Column:
    """Remove leading and trailing white space; keep case; empty stays empty."""
    return F.trim(col.cast("string"), F.lit(WHITE_SPACE))


def nonblank(col: Column) -> Column:
    """True when the text has something other than white space."""
    return F.coalesce(clean_text(col) != F.lit(""), F.lit(False))
