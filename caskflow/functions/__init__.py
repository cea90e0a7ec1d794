"""Column-level helpers: text cleaning, date parsing, numbers and product keys."""

from caskflow.functions.text import clean_text, nonblank
from caskflow.functions.dates import parse_date
from caskflow.functions.numbers import (as_long, as_money, money_sum, pct, qty_sum,
                                        ratio, ratio_or_zero)
from caskflow.functions.product_keys import (LOOSE, STRICT, loose_description, loose_key,
                                             loose_key_or_null, loose_size, normalize_description,
                                             normalize_size, product_key,
                                             strict_description, strict_key, strict_size,
                                             text_key, with_product_key)

__all__ = [
    "clean_text", "nonblank", "parse_date", "as_long", "as_money", "money_sum", "qty_sum",
    "ratio", "ratio_or_zero", "pct", "loose_description", "loose_size", "loose_key",
    "loose_key_or_null", "strict_description", "strict_size", "strict_key", "text_key", "LOOSE", "STRICT",
    "normalize_size", "normalize_description", "product_key", "with_product_key",
]
