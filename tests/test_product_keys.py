"""Product keys of spellings written out by hand, with the key each must get."""

import pytest

from caskflow.functions import LOOSE, STRICT, with_product_key

CASES = [
    (1, "Old  Oak Gin", "750mL", "1|OLD OAK GIN|750ml", "1|old oak gin|750ml"),
    (1, " old oak\tgin ", "0.75 L", "1|OLD OAK GIN|750ml", "1|old oak gin|750ml"),
    (2, "Añejo - 50%", "100000ml", "2|AÑEJO - 50%|100000ml", "2|a ejo 50|100000ml"),
    (2, "Rum", "123450ml", "2|RUM|123450ml", "2|rum|123450ml"),
    (2, "Rum", "186.50ml", "2|RUM|186.5ml", "2|rum|186ml"),
    (2, "Rum", "0ml", "2|RUM|0ml", "2|rum|0ml"),
    (2, "Rum", "10ml", "2|RUM|10ml", "2|rum|10ml"),
    (3, "Gin", "Liter", "3|GIN|liter", "3|gin|1000ml"),
    (3, "Gin", ".5L", "3|GIN|.5l", "3|gin|500ml"),
    (3, "Gin", "50mL 4 Pk", "3|GIN|50ml4pk", "3|gin|50ml 4 pk"),
    (None, None, None, "__MISSING_BRAND__|__MISSING_DESCRIPTION__|__MISSING_SIZE__",
     "__MISSING_BRAND__|__MISSING_DESCRIPTION__|__MISSING_SIZE__"),
]


@pytest.mark.parametrize("profile, expected", [(STRICT, 3), (LOOSE, 4)])
def test_keys_of_known_spellings(spark, profile, expected):
    rows = spark.createDataFrame([(n, *case[:3]) for n, case in enumerate(CASES)],
                                 "n int, brand long, description string, size string")
    found = {r.n: r.k for r in with_product_key(rows, "k", profile).collect()}
    assert found == {n: case[expected] for n, case in enumerate(CASES)}
