"""Personal data in texts: fixed formats first, then bootstrapped contexts.

E-mail and IP addresses, card and phone numbers are found by their formats.
These seed a graph of identifiers and the lexical patterns that announce them (up
to two words before).  A few rounds of scoring tell which patterns announce one
kind of data.  Other tokens that look like identifiers and stand in such a pattern
are reported too, although they fit none of the formats.  A token looks like one if
it has four digits, or a sign other than ' and - between letters or digits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.operators.aggregate import materialize

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3
CONFIDENCE = 0.8
MIN_SEEDS = 5

# Possessive repeats keep long runs of digits or letters linear.  A match starts
# where its run of characters does, or right after the match before.
_FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_JOINED = r"[^\s]*?[\p{L}0-9][^\s\p{L}0-9'’,-]{1,3}[\p{L}0-9]"
_TOKEN = rf"(?<![^\s])(?=[^\s]{{6}})(?=(?:[^\s0-9]*+[0-9]){{4}}|{_JOINED})[^\s]*[\p{{L}}0-9]"
# Matches are placed in blocks, because an array is copied whenever it grows.
_BLOCK = 128
_SPANS = "array<struct<start:int,kind:int,end:int,value:string,pattern:string>>"


def _with(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, found, before) of each match, in code points from 0.
    ``before`` is the text between the match and the one before it."""
    # The text after the last match has no match beside it and is dropped at the end.
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.split(text, pattern, -1).alias("before"))
    width = lambda p: F.length(p.before) + F.coalesce(F.length(p.found), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")

    def place(block: Column, at: Column) -> Column:
        def step(held: Column, pair: Column) -> Column:
            end = held.at + width(pair)
            return F.struct(end.alias("at"), F.concat(held.spans, F.array(F.struct(
                (held.at + F.length(pair.before)).alias("start"), end.alias("end"),
                pair.found.alias("found"), pair.before.alias("before")))).alias("spans"))
        return F.aggregate(block, F.struct(at.alias("at"), empty.alias("spans")), step, lambda held: held.spans)

    def place_all(blocks: Column) -> Column:
        starts = F.aggregate(
            F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, p: n + width(p))),
            F.array(F.lit(0)), lambda held, n: F.concat(held, F.array(F.element_at(held, -1) + n)))
        return _with(starts, lambda s: F.flatten(F.transform(blocks, lambda b, n: place(b, F.get(s, n)))))

    blocks = _with(pairs, lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p), F.lit(_BLOCK)), lambda first: F.slice(p, first, F.lit(_BLOCK))))
    return F.filter(_with(blocks, place_all), lambda m: m.found.isNotNull())


def _announcement(before: Column) -> Column:
    """The last two words of ``before`` with their spaces, digits as 0.  Reversed, so
    that the search starts at the end."""
    words = F.reverse(F.regexp_extract(F.reverse(before), r"^\s++[^\s]++(?:\s++[^\s]++)?+", 0))
    return F.regexp_replace(F.regexp_replace(words, "[0-9]+", "0"), r"\s+", " ")


def _passes(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        backwards = F.split(F.reverse(digits), "")
        total = F.aggregate(
            F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
                2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0))),
            F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def _kind_spans(text: Column, number: int, kind: str) -> Column:
    spans = F.transform(
        F.filter(_matches(text, _FORMATS[kind]), lambda m: _passes(kind, m.found)),
        lambda m: F.struct(m.start.alias("start"), F.lit(number).alias("kind"), m.end.alias("end"),
                           m.found.alias("value"), _announcement(m.before).alias("pattern")))
    return F.when(F.contains(text, F.lit(_NEEDED[kind])), spans).otherwise(F.array().cast(_SPANS))


def format_spans(text: Column) -> Column:
    """For each of ``KINDS`` the spans of its format in order: start, kind (its place
    in ``KINDS``), end, value and the words that announce it."""
    return F.array(*[_kind_spans(text, n, kind) for n, kind in enumerate(KINDS)])


def _meets(spans: Column, start: Column, end: Column) -> Column:
    """Whether one of ``spans``, which lie one after another, overlaps start to end.
    Halving finds the first span that ends after ``start``."""
    def halve(held: Column, _: Column) -> Column:
        middle = F.shiftright(held.low + held.high, 1)
        return F.when(held.low >= held.high, held).when(
            F.get(spans, middle).end > start, F.struct(held.low.alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), held.high.alias("high")))

    found = F.aggregate(F.sequence(F.lit(1), F.length(F.bin(F.size(spans)))),
                        F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")), halve,
                        lambda held: F.coalesce(F.get(spans, held.low).start < end, F.lit(False)))
    return (F.size(spans) > 0) & found


def _candidates(text: Column, formats: Column) -> Column:
    """Tokens that look like identifiers and overlap no span of a format."""
    free = F.filter(_matches(text, _TOKEN), lambda m: ~F.exists(
        formats, lambda spans: _meets(spans, m.start, m.end)))
    return F.transform(free, lambda m: F.struct(
        m.start.alias("start"), F.lit(None).cast("int").alias("kind"), m.end.alias("end"),
        m.found.alias("value"), _announcement(m.before).alias("pattern")))


def pattern_kinds(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, kind) of the patterns that announce one kind of data.

    ``edges`` has ``pattern``, ``value`` and the ``kind`` of seeds.  A pattern's
    confidence in a kind is the mean score of its distinct values, smoothed; a
    value scores 1 for the kind of its format, else the best confidence among its
    patterns.  Patterns need ``MIN_SEEDS`` distinct seeds of their kind."""
    graph = materialize(edges.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    sizes = materialize(graph.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
                        .where(F.col("size") >= MIN_SEEDS))
    seeds = graph.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    scores, confident = seeds, None
    for _ in range(rounds):
        votes = graph.select("pattern", "value").join(scores, "value").groupBy("pattern", "kind").agg(
            F.sum("score").alias("score"), F.sum((F.col("score") == 1).cast("int")).alias("seeds"))
        confident = materialize(votes.where(F.col("seeds") >= MIN_SEEDS).join(sizes, "pattern").select(
            "pattern", "kind", (F.col("score") / (F.col("size") + 1)).alias("score")))
        learned = graph.where("kind is null").select("pattern", "value").join(confident, "pattern").select(
            "value", "kind", F.least("score", F.lit(0.999)).alias("score"))
        scores = materialize(seeds.union(learned).groupBy("value", "kind").agg(F.max("score").alias("score")))
    return confident.where(F.col("score") >= CONFIDENCE).groupBy("pattern").agg(
        F.max_by("kind", "score").alias("kind"))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans (start, kind, end) of every row.

    ``base`` follows the formats alone; ``added`` are tokens in confident patterns
    that overlap no base span.  NULL and empty texts have no spans.  Repeated rows
    are reported each.  Other columns are not read."""
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        documents.select("doc_id", text.alias("text")).withColumn("formats", format_spans(F.col("text")))
        .select("doc_id", F.flatten("formats").alias("known"),
                _candidates(F.col("text"), F.col("formats")).alias("tokens"),
                F.monotonically_increasing_id().alias("row")))
    announced = F.col("pattern") != ""
    edges = rows.select(F.explode(F.concat("known", "tokens")).alias("t")).select("t.pattern", "t.value", "t.kind")
    kinds = materialize(pattern_kinds(edges.where(announced)))
    added = rows.select("row", F.explode("tokens").alias("t")).select(
        "row", "t.start", "t.end", "t.pattern").where(announced).join(kinds, "pattern").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("added"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    base = F.array_sort(F.transform("known", lambda s: F.struct(
        s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))))
    return rows.select("row", "doc_id", base.alias("base")).join(added, "row", "left").select(
        "doc_id", "base", F.coalesce("added", none).alias("added"))


def personal_data_of_documents(spark, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document under ``sf_dir``."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kinds = F.transform("base", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat("base", "added"))).alias("spans"))
