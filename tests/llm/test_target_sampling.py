"""Importance resampling against a plain version on small made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from caskflow.llm.target_sampling import sample_like

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def features(text, longest):
    words = WORD.findall((text or "").translate(UPPER))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000
                   for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, longest):
    own = [(d, *features(t, longest)) for d, t in docs]
    s = Counter(b for _, _, found in own for b in found)
    t = Counter(b for text in target for b in features(text, longest)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
            for b in range(10000)]
    rows = []
    for d, words, found in own:
        h = int(hashlib.sha256(f"2024:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([d, len(found), weight, score, len(words) >= 20])
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able, 1):
        row[4] = rank if rank <= 10 * len(able) // 100 else None
    return [tuple(r[:4]) + (r[4] or None,) for r in rows]


TEXTS = ["Wine and\nspirits\n\nof the  house, " * 5, "a b c d e f g h i j k l m n o p q r s t", None, "", "\n\n",
         "Été à la MAISON\nÉTÉ\n" * 9, "same line here\n" * 30, "x" * 5000 + " y" * 3000, "one\ttwo 3 four\r\nfive " * 6]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_a_plain_version(spark, longest):
    docs = [(i, TEXTS[i % len(TEXTS)] if i % 3 else f"wine {i} cellar\nred grapes of {i % 7} " * 8)
            for i in range(90)] + [(5, "a repeated id"), (7, TEXTS[7]), (None, TEXTS[0])]
    docs.append(docs[3])
    target = ["red wine of the cellar\nwhite wine", None, "grapes"]
    df = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").repartition(5)
    got = sample_like(df, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    key = lambda row: tuple((v is None, v or 0) for v in row)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain(docs, target, longest), key=key)


def test_empty_tables_draw_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sample_like(none, none).count() == 0
    one = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert [(r.doc_id, r.n_features, r["rank"]) for r in sample_like(one, none).collect()] == [(1, 30, None)]
