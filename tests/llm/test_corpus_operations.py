"""Corpus operations on small tables made up here, odd rows included: NULLs,
empty texts, repeated rows, very long texts and columns with clashing names."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskflow.llm import (decontamination, line_chunks, near_duplicates, personal_data, quality,
                          resharding, sentencepiece_codec, suffix_tree, toxicity, vector_search)
from caskflow.llm.labelled import held_out

DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, "
             "id long, score double, shard int, hash long")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        [(i, t, "en", f"s{n % 3}", None, 1, 0.5, 9, 7) for n, (i, t) in enumerate(zip(ids, texts))],
        DOCUMENTS)


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(1, 30_000)
    return [None, "", " \n ", "one", prose(2, 60), prose(2, 60), "x" * 50_000, long, "1" * 5000 + " é😀"]


def test_near_duplicates_match_brute_force(spark, odd_texts):
    base = prose(5, 300).split()
    copies = []
    for n in range(12):
        words = list(base)
        words[10 + 20 * n] = "changed"
        copies.append(" ".join(words))
    other = " ".join(base[:150]) + " " + prose(6, 150)
    texts = odd_texts + copies + [other, "one"]
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == len(texts)
    first = len(odd_texts)
    assert {found[first + n] for n in range(12)} == {first}
    assert found[first + 12] == first + 12
    assert found[3] == found[len(texts) - 1] == 3 and found[0] == found[1] == 0
    assert found[4] == found[5] == 4


def test_copies_edited_independently_join_their_original(spark):
    # By weight, each copy is 0.83 like the original and at most 0.75 like any other copy.
    base, texts = prose(8, 400).split(), []
    for n in range(50):
        words, rng = list(base), random.Random(n)
        for at in rng.sample(range(2, 80), 3):
            words[5 * at - 2] = f"edit{n}"
        texts.append(" ".join(words))
    texts.insert(25, " ".join(base))
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert len(rows) == 51 and {r.class_id for r in rows} == {0}


def test_near_copy_of_a_very_frequent_text(spark):
    # A third of all rows hold one text, and six words of another row differ from it.
    words = prose(9, 400).split()
    texts = [" ".join(words)] * 100 + [prose(300 + n, 100) for n in range(200)]
    words[30:390:60] = ["changed"] * 6
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts + [" ".join(words)])).collect()
    assert {r.doc_id for r in rows if r.class_id == 0} == {*range(100), 300}


def test_rows_apart_are_compared_with_all_others_of_their_bucket(spark, monkeypatch):
    """Copies with 30 new words at places of their own are near their original only.
    Twelve texts that share two thirds of the words with it are near none."""
    words = [f"w{n}" for n in range(400)]
    edited = lambda name, first, count: " ".join(
        f"{name}{n}" if first <= n < first + count else w for n, w in enumerate(words))
    texts = {f"a{n:02}": edited(f"s{n}x", 10 * n, 130) for n in range(12)}
    texts |= {f"b{n}": edited(f"c{n}x", 60 * n, 30) for n in range(6)} | {"c": " ".join(words)}
    rows = spark.createDataFrame(list(texts.items()), "id string, text string")
    members = rows.select(F.lit(1).cast("long").alias("bucket"), "id", F.col("id").alias("label"))
    idf = spark.sparkContext.broadcast(np.ones(near_duplicates.FREQUENCY_SLOTS))
    for group in (1_000, 4):
        monkeypatch.setattr(near_duplicates, "GROUP", group)
        links = near_duplicates._links_apart(members, rows, idf, 0.8)
        roots = {r.id: r.root for r in near_duplicates._classes(links).collect()}
        assert roots == {name: "b0" for name in texts if name[0] in "bc"}


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates.near_duplicate_classes(documents(spark, [])).count() == 0


def test_repeated_passages_keep_their_first_place(spark, odd_texts):
    passage = "\n".join(prose(n, 15) for n in range(20, 25))
    texts = odd_texts + [f"{prose(30, 9)}\n{passage}\n{prose(31, 9)}", f"{prose(32, 9)}\n{passage}",
                         f"{prose(33, 9)}\nshort\nlines", f"{prose(34, 9)}\nshort\nlines"]
    result = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(documents(spark, texts)).collect()}
    n = len(odd_texts)
    assert result[n].text == texts[n] and result[n].removed_lines == 0
    assert result[n + 1].text == prose(32, 9) and result[n + 1].removed_lines == 5
    assert [result[n + k].text for k in (2, 3)] == texts[n + 2:]
    assert result[0].text is None and result[4].text == texts[4] and result[5].text == ""


def test_overlapping_passages_leave_each_a_place(spark):
    a, b, c = (prose(n, 9) for n in (40, 41, 42))
    joined = [f"{a}\n{b}", f"{b}\n{c}", f"{a}\n{b}\n{c}"]
    result = line_chunks.remove_repeated_chunks(documents(spark, joined)).orderBy("doc_id").collect()
    assert [r.text for r in result] == joined
    a, b, c = (prose(n, 20) for n in (43, 44, 45))
    result = line_chunks.remove_repeated_chunks(documents(spark, [f"{b}\n{c}", f"{a}\n{b}\n{c}", f"{a}\n{b}"]))
    assert [r.text for r in result.orderBy("doc_id").collect()] == [f"{b}\n{c}", a, f"{a}\n{b}"]


def test_every_removed_passage_still_stands_whole(spark):
    rng = random.Random(6)
    lines = [prose(100 + n, rng.choice([5, 9, 14, 30])) for n in range(12)]
    texts = []
    for n in range(60):
        start = rng.randrange(12)
        texts.append("\n".join([prose(200 + n, 6), *(lines * 2)[start:start + rng.randint(1, 7)], prose(300 + n, 6)]))
    result = line_chunks.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    kept = [f"\n{r.text}\n" for r in result]
    assert sum(r.removed_lines for r in result) > 50
    for row, text in zip(result, texts):
        left, removed = row.text.split("\n"), []
        for line in text.split("\n") + [None]:
            if line is not None and (not left or line != left[0]):
                removed.append(line)
                continue
            left = left[1:]
            words = " ".join(removed).split()
            assert not removed or len(words) >= 25 and all(
                any(f"\n{x}\n" in k for k in kept) for x in removed)
            removed = []


def test_shards_hold_even_counts_and_move_least(spark):
    rows = spark.createDataFrame([(i, 1 + i % 90, 0 if i < 70 else 1 + i % 2) for i in range(101)],
                                 "doc_id long, size long, home int")
    from pyspark.sql import functions as F
    placed = resharding.reshard(rows, F.col("home"), F.col("size"), 4, ["doc_id"]).toPandas()
    assert len(placed) == 101 and placed.doc_id.is_unique
    counts = placed.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert counts["size"].max() - counts["size"].min() <= 1
    assert (counts["max"] + 1 == counts["size"]).all() and (counts["nunique"] == counts["size"]).all()
    # Shard 0 gives up rows beyond its share and no other shard sends any.
    assert set(placed[placed.old_shard != placed.shard].old_shard) == {0}
    assert (placed.old_shard != placed.shard).sum() == 70 - counts["size"][0]


def test_changed_shards_are_written_whole(spark, tmp_path):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(i, 1 + i % 9, (i >= 30) + (i >= 46)) for i in range(69)],
                                 "doc_id long, size long, home int")
    placed = resharding.reshard(rows, F.col("home"), F.col("size"), 3, ["doc_id"])
    changed = resharding.write_changed_shards(placed, f"{tmp_path}/shards")
    moved = {s for r in placed.collect() if r.old_shard != r.shard for s in (r.old_shard, r.shard)}
    assert changed == sorted(moved) == [0, 1]
    columns = ["doc_id", "size", "home", "old_shard", "shard", "slot"]
    written = spark.read.parquet(f"{tmp_path}/shards").select(columns).collect()
    assert sorted(written) == sorted(placed.where(F.col("shard").isin(changed)).select(columns).collect())


def test_flow_takes_the_cheapest_units():
    sent = resharding.minimum_cost_flow([3, 2], [2, 3], [[0, 5], [0, 1]])
    assert sent == [[2, 1], [0, 2]]


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows, toxic, good = random.Random(3), [], [], []
    for n in range(400):
        text = prose(1000 + n, rng.randint(30, 90))
        toxic.append(n % 5 == 0)
        good.append(n % 4 != 1)
        if toxic[-1]:
            text += " zqxzqx" + prose(n, 3)
        rows.append(text if good[-1] else text.replace(" ", "## "))
    labels = spark.createDataFrame(
        [(n, int(g), int(t)) for n, (g, t) in enumerate(zip(good, toxic))] + [(None, 1, 1), (7000, None, None)],
        "doc_id long, quality int, toxic int")
    return rows, labels, toxic, good


@pytest.mark.parametrize("score, truth, accuracy", [
    (toxicity.score_toxicity, 2, 0.95), (quality.score_quality, 3, 0.95)])
def test_classifiers_hold_up_on_unseen_labels(spark, labelled, odd_texts, score, truth, accuracy):
    docs = documents(spark, labelled[0] + odd_texts)
    rows = score(docs, labelled[1]).collect()
    assert len(rows) == len(labelled[0]) + len(odd_texts)
    assert all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 400]
    assert np.mean([r.predicted == labelled[truth][r.doc_id] for r in unseen]) >= accuracy
    assert score(docs, labelled[1].limit(0)).count() == len(rows)


def test_personal_data_equals_plain_matching(spark, odd_texts):
    # Addresses and numbers invented for this test.
    texts = odd_texts + [
        "a@b.com_foo@bar.co.uk x@y@z.com", "1.2.3.4.5.6.7.8 and 300.1.1.1, 010.001.0.9",
        "é4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (614) 555-8001 +12 +1+1 (22) 333-4444 55", "@@..++"]
    formats = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
               "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
               "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = [int(d) for d in re.sub("[^0-9]", "", found)][::-1]
        if kind == "card":
            doubled = [d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(digits)]
            return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return {"email": True, "phone": 10 <= len(digits) <= 15,
                "ip": kind == "ip" and all(int(p) < 256 for p in found.split("."))}[kind]

    found = {r.doc_id: r.base for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for n, text in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, kind in enumerate(formats)
                      for m in re.finditer(formats[kind], text or "") if valid(kind, m[0]))
        assert [tuple(s) for s in found[n]] == want


def test_contexts_reveal_identifiers_without_a_format(spark):
    # Made-up card numbers; the last one lacks digits, so only its context tells.
    def card(n):
        digits = f"4{n:014d}"
        total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(digits[::-1]))
        return digits + str(-total % 10)
    texts = [f"{prose(n, 4)} my card {card(n)} ends" for n in range(30)] + ["pay by my card 41239998 now"]
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    added = {r.doc_id: [tuple(s) for s in r.added] for r in rows if r.added}
    assert added == {30: [(15, 2, 23)]}


def test_contexts_reveal_a_new_spelling_of_addresses(spark):
    # Made-up addresses; the last ones are spelled in a way that no format covers.
    texts = [f"{prose(n, 4)} write to user{n}@mail.example {prose(n, 3)}" for n in range(30)]
    texts += ["please write to eve(at)mail.example.", "we went to eve(at)mail.example.", "write to everybody"]
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert {r.doc_id: [tuple(s) for s in r.added] for r in rows if r.added} == {30: [(16, 0, 35)]}


def test_long_lists_of_numbers_are_read_in_linear_time(spark):
    # Made-up numbers; each address stands between two others, a megabyte in all.
    texts = ["".join(f"10.0.{n % 256}.{n % 199} a{n}@b.example 123456{n}, " for n in range(25_000))]
    row = personal_data.find_personal_data(documents(spark, texts)).first()
    assert [tuple(s) for s in row.base if s.kind == 1] == [
        (m.start(), 1, m.end()) for m in re.finditer(r"10(\.[0-9]+){3}", texts[0])]
    assert sum(s.kind == 0 for s in row.base) == 25_000


def test_nearest_vectors_equal_a_full_scan(spark):
    rng = np.random.default_rng(4)
    data = rng.integers(-40, 40, (300, 8))
    data[100:160] = data[100]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, vector array<long>")
    found = vector_search.nearest_vectors(rows, rows.where("vec_id % 7 = 0"), 5).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    for q in range(0, 300, 7):
        score = data @ data[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, score[i]) for i in order]
    few = rows.where("vec_id < 3")
    assert vector_search.nearest_vectors(few, few, 5).count() == 6
    assert vector_search.nearest_vectors(rows.limit(0), few, 5).count() == 0


def test_text_scores_follow_word_counts(spark, odd_texts):
    from pyspark.sql import functions as F
    texts = odd_texts + ["The cat sat", "the CAT", "a dog\tsat"]
    docs = documents(spark, texts).withColumn("learn", F.col("doc_id") != len(texts) - 1)
    rows = {r.doc_id: r for r in suffix_tree.score_texts(docs).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]
             for t in texts]
    seen = [w for t in words[:-1] for w in t]
    for n, t in enumerate(words):
        want = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in t) if len(t) < 99 else None
        assert rows[n].n_tokens == len(t) and rows[n].train_tokens == len(seen)
        assert want is None or rows[n].base_score == pytest.approx(want)
        assert rows[n].score < 0
    assert rows[len(texts) - 1].n_known == 2


def test_random_letters_score_below_new_words_in_the_style_of_the_corpus(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices(["ba", "ne", "lo", "ti", "ra"], k=rng.randint(2, 5)))
    texts = [" ".join(word() for _ in range(60)) for _ in range(80)]
    texts.append(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)))
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id < 79 AS learn")
    rows = {r.doc_id: r.score for r in suffix_tree.score_texts(docs).collect()}
    assert rows[80] < 2 * rows[79] < 0


def test_text_scores_depend_on_the_order_of_words(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["red fox", "old owl"]) for _ in range(40)) for _ in range(60)]
    texts += ["red fox old owl " * 9, "red owl old fox " * 9]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id < 60 AS learn")
    scores = {r.doc_id: r.score for r in suffix_tree.score_texts(docs).collect()}
    assert scores[61] < 3 * scores[60] < 0
    for share in ("FREQUENT_WORDS", "FREQUENT_WINDOWS"):
        monkeypatch.setattr(suffix_tree, share, 0.02)
    joined = {r.doc_id: r.score for r in suffix_tree.score_texts(docs).collect()}
    assert joined == pytest.approx(scores)


def test_word_chances_match_a_plain_suffix_tree(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices(["ba", "nel", "o", "ti", "é"], k=rng.randint(1, 5))) for _ in range(900)]
    words = list(dict.fromkeys([*words, "a" * 400, "zq"]))
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(900)] + ["a" * 400 + "  zq"]
    learn = [n % 9 != 4 for n in range(len(texts))]

    spelt = [b" " + "".join(w + " " for w in text.split()).encode() + b"\n" for text in texts]
    tree = {}
    for n, text in enumerate(spelt):
        for at in range(1, len(text)):
            for depth in range(min(at, suffix_tree.DEPTH) + 1):
                after = tree.setdefault(text[at - depth:at], {})
                after[text[at]] = after.get(text[at], 0) + learn[n]

    def kept(context):
        after, shorter = tree[context], tree[context[1:]]
        total, above = sum(after.values()), sum(shorter.values())
        return not context or suffix_tree.DIVERGENCE < sum(
            n * np.log(n / total / (shorter[c] / above)) for c, n in after.items() if n)

    keeps = {context: kept(context) for context in tree}

    def chance(context, letter):
        before = chance(context[1:], letter) if context else 1 / 256
        after = tree[context]
        return (after[letter] + suffix_tree.PRIOR * before) / (
            sum(after.values()) + suffix_tree.PRIOR) if keeps[context] else before

    docs = documents(spark, texts).withColumn("learn", F.col("doc_id") % 9 != 4)
    found = [r.score for r in suffix_tree.score_texts(docs).orderBy("doc_id").collect()]
    want = [sum(np.log10(chance(text[max(0, at - suffix_tree.DEPTH):at], text[at])) for at in range(1, len(text)))
            for text in spelt]
    assert any(keeps[c] for c in tree if len(c) == 3) and not all(keeps.values())
    assert np.allclose(found, want)


def test_sentencepiece_ids_equal_the_library(spark, odd_texts):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(8)
    parts = ["a", "b", " ", "  ", "the", "\n", "é", "▁", "😀", "##", "aaa", " " * 17, "ing", "中", "\0"]
    texts = odd_texts + ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    for row in sentencepiece_codec.encode_and_decode(documents(spark, texts), path).collect():
        ids = model.encode(texts[row.doc_id] or "")
        assert row.token_ids == ids and row.decoded == model.decode(ids)


def test_long_words_get_the_ids_of_the_library():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoder = sentencepiece_codec.Encoder(sentencepiece_codec.Vocabulary(path))
    rng = random.Random(9)
    pieces = [model.id_to_piece(i).strip("▁") for i in range(300, 32_000)]
    texts = ["".join(rng.choices(letters, k=size)) for size in (65, 300, 4000) for letters in (
        "abcdefghijklmnopqrstuvwxyz", "etaoins", "0123456789", pieces, ["x" * 7, "-=" * 20, "a", "é中"])]
    texts += [word * 700 for word in ("x", "the", "banana", "-=")] + ["".join(rng.choices("abcdefgh", k=300_000))]
    ids, counts = encoder.encode(texts)
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert found.tolist() == model.encode(text)


def test_benchmark_items_are_found_in_long_texts(spark, odd_texts):
    item = prose(50, 40)
    cut = " ".join(item.split()[:37])
    half = " ".join(item.split()[:20])
    texts = odd_texts + [f"{prose(51, 5000)} {item} {prose(52, 900)}", f"{prose(53, 80)} {cut}",
                         f"{prose(54, 80)} {half}", "what is it"]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "what is it"), (5, item)],
                                  "item_id long, text string")
    found = decontamination.contained_items(documents(spark, texts), items).collect()
    n = len(odd_texts)
    assert {(r.doc_id, r.item_id) for r in found} == {
        (n, 1), (n, 5), (n + 1, 1), (n + 1, 5), (n + 3, 4)}
    assert min(r.containment for r in found) == pytest.approx(33 / 36)


def test_short_benchmark_items_are_found_with_an_end_word_changed(spark):
    items = [prose(400 + n, 9 + n % 3) for n in range(60)]
    texts = [f"{prose(500 + n, 30)} " + " ".join(
        ["changed"] + t.split()[1:] if n % 2 else t.split()[:-1] + ["changed"]) for n, t in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contained_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, n) for n in range(60)}


def test_rows_without_an_id_are_searched_for_benchmark_items_each(spark):
    item = prose(600, 40)
    halves = [" ".join(item.split()[:22]), " ".join(item.split()[18:])]
    texts = [f"{prose(601, 50)} {item}", *halves, None, prose(602, 50), item]
    docs = documents(spark, texts, ids=[None, None, None, None, None, 7])
    found = decontamination.contained_items(
        docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.text_id) for r in found} == {
        (None, hashlib.sha256(texts[0].encode()).hexdigest()), (7, None)}
    assert [r.containment for r in found] == [1.0, 1.0]
    assert not decontamination.contained_items(docs.limit(0), docs.limit(0).selectExpr(
        "doc_id AS item_id", "text")).collect()


def test_held_out_rows_follow_the_id(spark):
    import zlib
    rows = spark.range(50).select("id", held_out("id").alias("out")).collect()
    assert [r.out for r in rows] == [zlib.crc32(str(r.id).encode()) % 4 == 2 for r in rows]


def test_pipeline_keeps_clean_documents(spark, labelled, tmp_path):
    import corpus_pipeline
    texts = labelled[0][:200] + [labelled[0][0], prose(77, 40)]
    documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(
        f"{tmp_path}/documents.parquet")
    labelled[1].write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(77, 40))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    good = {n for n in range(200) if labelled[3][n]}
    assert len(good - kept) <= 3 and 201 not in kept and len(kept - good) <= 3
    assert not {0, 200} <= kept
