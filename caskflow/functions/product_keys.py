"""Deterministic product identity: the loose and the strict normalisation profiles.

A product is (brand, description, size).  Two profiles fold spelling variants:

* loose: lower-case description with every run outside ``a-z0-9`` turned into
  one space; sizes in litres or millilitres (any decimal form, spaces allowed)
  rounded to whole millilitres; ``liter``/``litre`` alone means one litre.
* strict: upper-case description with white space collapsed, punctuation kept;
  sizes with all spaces removed, litres converted to whole millilitres and
  millilitres kept to six significant digits.

Rounding is half-to-even on the binary double value.  :func:`with_product_key`
adds a key to a DataFrame in small projection steps, so every intermediate
value is computed once per row; run it on distinct spellings, not fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.functions.text import clean_text

# Placeholders written into a product key for a missing part.
MISSING_BRAND = "__MISSING_BRAND__"
MISSING_DESCRIPTION = "__MISSING_DESCRIPTION__"
MISSING_SIZE = "__MISSING_SIZE__"

# Whole-value spellings of one litre accepted by the loose profile.
LITRE_WORDS = ["liter", "liters", "litre", "litres"]

_ANY_NUMBER = r"([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)"
_LOOSE_LITRES = rf"^{_ANY_NUMBER}\s*l$"
_LOOSE_MILLILITRES = rf"^{_ANY_NUMBER}\s*ml$"
_STRICT_LITRES = r"^(\d+(?:\.\d+)?)l$"
_STRICT_MILLILITRES = r"^(\d+(?:\.\d+)?)ml$"

LOOSE = "loose"
STRICT = "strict"


def _whole_ml(number: Column) -> Column:
    return F.concat(F.bround(number, 0).cast("long").cast("string"), F.lit("ml"))


def _six_significant(number: Column) -> Column:
    """Up to six significant digits; zeros go only after a decimal point."""
    printed = F.format_string("%.6g", number)
    return F.regexp_replace(printed, r"(?:\.0*|(\.[0-9]*[1-9])0+)(e|$)", "$1$2")


def loose_description(col: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(col), r"[^a-z0-9]+", " "))


def strict_description(col: Column) -> Column:
    return F.regexp_replace(F.upper(clean_text(col)), r"(?U)\s+", " ")


def _size_text(col: Column, profile: str) -> Column:
    text = F.lower(clean_text(col))
    return F.regexp_replace(text, r"(?U)\s+", "") if profile == STRICT else text


def _size_from_parts(text: Column, litres: Column, millilitres: Column, profile: str) -> Column:
    """Normalised size from the size text and the number before ``l`` / ``ml``
    ('' when that pattern does not match)."""
    if profile == STRICT:
        return (F.when(litres != "", _whole_ml(litres.cast("double") * 1000))
                 .when(millilitres != "",
                       F.concat(_six_significant(millilitres.cast("double")), F.lit("ml")))
                 .otherwise(text))
    lit_value, ml_value = litres.try_cast("double"), millilitres.try_cast("double")
    return (F.when(text.isin(*LITRE_WORDS), F.lit("1000ml"))
             .when(lit_value.isNotNull(), _whole_ml(lit_value * 1000))
             .when(ml_value.isNotNull(), _whole_ml(ml_value))
             .otherwise(text))


def _patterns(profile: str) -> tuple[str, str]:
    return (_STRICT_LITRES, _STRICT_MILLILITRES) if profile == STRICT else \
        (_LOOSE_LITRES, _LOOSE_MILLILITRES)


def normalize_size(col: Column, profile: str) -> Column:
    """Normalised size as one expression (for single columns and tests)."""
    text = _size_text(col, profile)
    lit_pattern, ml_pattern = _patterns(profile)
    return _size_from_parts(text, F.regexp_extract(text, lit_pattern, 1),
                            F.regexp_extract(text, ml_pattern, 1), profile)


def loose_size(col: Column) -> Column:
    return normalize_size(col, LOOSE)


def strict_size(col: Column) -> Column:
    return normalize_size(col, STRICT)


def normalize_description(col: Column, profile: str) -> Column:
    """Normalised description under the ``loose`` or ``strict`` profile."""
    return strict_description(col) if profile == STRICT else loose_description(col)


def product_key(brand: Column, description: Column, size: Column, profile: str) -> Column:
    """Product key with placeholders under the ``loose`` or ``strict`` profile."""
    return strict_key(brand, description, size) if profile == STRICT else \
        loose_key(brand, description, size)


def _missing(col: Column, placeholder: str) -> Column:
    return F.when(col.isNull() | (col == F.lit("")), F.lit(placeholder)).otherwise(col)


def _with_placeholders(brand: Column, description: Column, size: Column) -> Column:
    return F.concat_ws("|", F.coalesce(brand.cast("string"), F.lit(MISSING_BRAND)),
                       _missing(description, MISSING_DESCRIPTION),
                       _missing(size, MISSING_SIZE))


def loose_key(brand: Column, description: Column, size: Column) -> Column:
    """Loose product key with placeholders, as one expression."""
    return _with_placeholders(brand, loose_description(description), loose_size(size))


def strict_key(brand: Column, description: Column, size: Column) -> Column:
    """Strict product key with placeholders, as one expression."""
    return _with_placeholders(brand, strict_description(description), strict_size(size))


def loose_key_or_null(brand: Column, description: Column, size: Column) -> Column:
    """Loose key without placeholders: NULL when a part is NULL; an empty
    normalised description stays empty.  Used for matching and coverage."""
    return F.concat(brand.cast("string"), F.lit("|"), loose_description(description),
                    F.lit("|"), loose_size(size))


def with_product_key(df: DataFrame, out: str, profile: str, placeholders: bool = True,
                     brand: str = "brand", description: str = "description",
                     size: str = "size", size_out: str | None = None) -> DataFrame:
    """Add the product key ``out`` (and the normalised size as ``size_out``
    when given) in projection steps that each compute a value once."""
    describe = strict_description if profile == STRICT else loose_description
    lit_pattern, ml_pattern = _patterns(profile)
    staged = df.withColumn("_pk_desc", describe(F.col(description))) \
               .withColumn("_pk_text", _size_text(F.col(size), profile))
    staged = staged.withColumn("_pk_l", F.regexp_extract("_pk_text", lit_pattern, 1)) \
                   .withColumn("_pk_ml", F.regexp_extract("_pk_text", ml_pattern, 1))
    staged = staged.withColumn("_pk_size", _size_from_parts(
        F.col("_pk_text"), F.col("_pk_l"), F.col("_pk_ml"), profile))
    if placeholders:
        key = _with_placeholders(F.col(brand), F.col("_pk_desc"), F.col("_pk_size"))
    else:
        key = F.concat(F.col(brand).cast("string"), F.lit("|"), F.col("_pk_desc"), F.lit("|"),
                       F.col("_pk_size"))
    staged = staged.withColumn(out, key)
    if size_out:
        staged = staged.withColumn(size_out, F.col("_pk_size"))
    return staged.drop("_pk_desc", "_pk_text", "_pk_l", "_pk_ml", "_pk_size")


def text_key(*parts: Column) -> Column:
    """Parts as text joined by ``|``, ``<NULL>`` for a missing part."""
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("<NULL>")) for p in parts])
