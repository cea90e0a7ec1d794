"""Encode and decode texts with a SentencePiece BPE model, word by word.

Words of many texts are encoded together.  Their characters lie in one flat
array; every round finds the best-ranked pair of each word, merges its
occurrences from the left and closes the gaps, until no word has a pair left.
Long words merge in many places at once, so time grows with their length only.
The ids equal those of the sentencepiece library for models with identity
normalisation, byte fallback and the usual space in front."""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_NONE = np.iinfo(np.int32).max
_CACHED_WORDS = 400_000


class Vocabulary:
    """Merge rules and surfaces of a model, as arrays that are sent to tasks."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        pieces = {model.id_to_piece(i): i for i in range(size)
                  if not special[i] and not model.is_byte(i) and not model.is_unused(i)}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that join words are not supported")
        # Characters that only occur inside pieces get numbers after the ids.
        symbols = dict(pieces)
        for char in sorted({c for p in pieces for c in p}):
            symbols.setdefault(char, len(symbols) + size)
        self.radix = size + len(symbols) + 1
        order = {s: n for n, s in enumerate(sorted({-model.get_score(i) for i in pieces.values()}))}
        rank = np.full(self.radix, _NONE, dtype=np.int32)
        pairs = []
        for piece, i in pieces.items():
            rank[i] = order[-model.get_score(i)]
            for k in range(1, len(piece)):
                if piece[:k] in symbols and piece[k:] in symbols:
                    pairs.append((symbols[piece[:k]] * self.radix + symbols[piece[k:]], i))
        pairs.sort()
        self.pairs = np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max])
        self.merged = np.array([i for _, i in pairs] + [0], dtype=np.int32)
        self.rank = rank
        # After some merges a better pair can appear; those go one at a time.
        self.single = np.zeros(self.radix, dtype=bool)
        for pair, i in pairs:
            for part in divmod(pair, self.radix):
                self.single[part] |= rank[i] <= rank[part]
        last = max((ord(c) for c in symbols if len(c) == 1), default=0)
        self.chars = np.full(last + 2, -1, dtype=np.int32)
        for char, i in symbols.items():
            if len(char) == 1:
                self.chars[ord(char)] = i
        self.size = size
        self.longest = max(map(len, pieces), default=1)
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        blank = max((len(p) for p in pieces if not p.strip(SPACE)), default=0)
        even = [len(model.encode(" " * (k * blank - 1))) for k in (1, 2)] == [1, 2]
        self.longest_blank = blank if blank > 1 and even else 0
        surfaces = [b"" if model.is_control(i) else " ⁇ ".encode() if special[i]
                    else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                    else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        self.surface_start = np.cumsum([0, *map(len, surfaces)])
        self.surface = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self.control = np.array([model.is_control(i) for i in range(size)])
        self.spaced = np.array([s[:1] == b" " and not x and not model.is_byte(i)
                                for i, (s, x) in enumerate(zip(surfaces, special))])


def _take_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices of many ranges, one after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def _least_around(rank: np.ndarray, reach: int) -> np.ndarray:
    """The least of each rank and the ``reach`` ranks on either side of it."""
    least, held = np.pad(rank, reach, constant_values=_NONE), 1
    while held < 2 * reach + 1:
        step = min(held, 2 * reach + 1 - held)
        least = np.minimum(least[:-step], least[step:])
        held += step
    return least


def _undisturbed(hit: np.ndarray, symbol: np.ndarray, part: np.ndarray, piece: np.ndarray,
                 rank: np.ndarray, v: Vocabulary) -> np.ndarray:
    """Those of equal merges close to each other that can be done at once: all, if
    none brings up a better pair with its neighbours, else the leftmost alone."""
    if not len(hit):
        return hit
    made = piece[hit].astype(np.int64)
    before, after = np.maximum(hit - 1, 0), np.minimum(hit + 2, len(symbol) - 1)
    left, joined = symbol[before], np.append(False, np.diff(hit) == 2)
    left[joined] = made[:-1][joined[1:]]
    better = np.zeros(len(hit), dtype=bool)
    for a, b, there in ((left, made, (part[before] == part[hit]) & (hit > 0)),
                        (made, symbol[after], (part[after] == part[hit]) & (after == hit + 2))):
        pair = np.where(there & (a >= 0) & (b >= 0), a * v.radix + b, -1)
        at = np.searchsorted(v.pairs, pair)
        better |= (v.pairs[at] == pair) & (v.rank[v.merged[at]] <= rank[hit])
    leading = np.append(True, (np.diff(hit) > 2 * v.longest) | (part[hit[1:]] != part[hit[:-1]]))
    group = np.flatnonzero(leading)
    alone = np.repeat(np.logical_or.reduceat(better, group), np.diff(np.append(group, len(hit))))
    return hit[leading | ~alone]


def merge_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after another, and the number of ids of each.

    In a long word a pair need not wait for the best pair of the whole word.  What
    could take one of its symbols first is a piece of at most ``longest`` characters,
    and that piece would have to start from a better pair so close by.  So the best
    pair of each neighbourhood merges, and stretches without pairs are finished."""
    v = vocabulary
    code = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    symbol = v.chars[np.minimum(code, len(v.chars) - 1)]
    # Unknown characters keep their code point below zero and never merge.
    symbol = np.where(symbol < 0, -code.astype(np.int64) - 1, symbol)
    place, part = np.arange(len(symbol)), owner
    done = []
    while len(symbol):
        key = np.where((symbol[:-1] >= 0) & (symbol[1:] >= 0) & (part[:-1] == part[1:]),
                       symbol[:-1] * v.radix + symbol[1:], -1)
        at = np.searchsorted(v.pairs, key)
        piece = v.merged[at]
        rank = np.append(np.where(v.pairs[at] == key, v.rank[piece], _NONE), _NONE)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        size = np.diff(np.append(first, len(part)))
        best = np.repeat(np.minimum.reduceat(rank, first), size)
        wide = best
        if size.max() > 4 * v.longest:
            long = np.repeat(size > 4 * v.longest, size)
            best = np.where(long, _least_around(rank, v.longest), best)
            # Where a merge can bring up a better pair, its surroundings must be at rest too.
            wide = np.where(long, _least_around(rank, 2 * v.longest), wide)
        over = best == _NONE
        # In a run of overlapping pairs every other one merges, from the left.  A run
        # whose start has to wait for a better pair waits as a whole.
        run = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
        ready = np.repeat(rank[run] == best[run], np.diff(np.append(run, len(rank))))
        run = np.repeat(run, np.diff(np.append(run, len(rank))))
        hit = np.flatnonzero((rank == best) & ready & ~over)
        hit = hit[(hit - run[hit]) % 2 == 0]
        careful = v.single[piece[hit]]
        hit = np.sort(np.append(hit[~careful], _undisturbed(
            hit[careful & (rank[hit] == wide[hit])], symbol, part, piece, rank, v)))
        symbol[hit] = piece[hit]
        keep = ~over
        keep[hit + 1] = False
        done.append((place[over], symbol[over]))
        # What stands on both sides of a finished stretch is no longer adjacent.
        part = np.cumsum(np.append(True, (part[1:] != part[:-1]) | over[:-1]))[keep]
        place, symbol = place[keep], symbol[keep]
    if not done:
        return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
    place, symbol = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(place)
    word, symbol = owner[place[order]], symbol[order]
    missing = np.flatnonzero((symbol < 0) | (symbol >= v.size))
    if len(missing):
        known = {int(i): chr(c) for c, i in enumerate(v.chars) if i >= v.size}
        raw = [(chr(-s - 1) if s < 0 else known[s]).encode() for s in symbol[missing].tolist()]
        length = np.ones(len(symbol), dtype=np.int64)
        length[missing] = [len(r) for r in raw]
        spread = np.repeat(np.isin(np.arange(len(symbol)), missing), length)
        word, symbol = np.repeat(word, length), np.repeat(symbol, length)
        symbol[spread] = v.bytes[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    return symbol.astype(np.int32), np.bincount(word, minlength=len(words))


def _units(text: str, longest_blank: int) -> list[str]:
    """Parts of a text that encode on their own.  Each stands for itself with
    one space in front; spaces in a row stay with the word after them."""
    words = text.split(" ")
    if "" not in words:
        return words
    units, spaces = [], 0
    for n, word in enumerate(words):
        spaces += 1
        if word or n == len(words) - 1:
            if longest_blank:
                # Long runs of spaces fill whole blank pieces from the left.
                for _ in range((spaces - 1) // longest_blank):
                    units.append(" " * (longest_blank - 1))
                    spaces -= longest_blank
            units.append(" " * (spaces - 1) + word)
            spaces = 0
    return units


class _Slots(dict):
    """Numbers words as they are first seen."""

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        return slot


class Encoder:
    """Encodes batches of texts and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.slots = _Slots()
        self.ids, self.start, self.length = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of each."""
        if len(self.slots) > _CACHED_WORDS:
            self._forget()
        known, used, counts = len(self.slots), [], []
        for text in texts:
            units = _units(text.replace(SPACE, " "), self.vocabulary.longest_blank) if text else []
            used.append(np.fromiter(map(self.slots.__getitem__, units), np.int64, len(units)))
            counts.append(len(units))
        new = list(self.slots)[known:]
        if new:
            ids, length = merge_words([SPACE + w.replace(" ", SPACE) for w in new], self.vocabulary)
            start = len(self.ids) + np.cumsum(length) - length
            self.ids = np.concatenate([self.ids, ids])
            self.start, self.length = np.append(self.start, start), np.append(self.length, length)
        used = np.concatenate(used) if used else np.zeros(0, np.int64)
        length = self.length[used]
        sums = np.append(0, np.cumsum(length))
        return self.ids[_take_ranges(self.start[used], length)], np.diff(sums[np.cumsum([0, *counts])])


def decode(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """Texts of consecutive lists of ids.  Bytes that form no character become
    U+FFFD each; a space that the first piece starts with is dropped."""
    v = vocabulary
    start, length = v.surface_start[ids], np.diff(v.surface_start)[ids]
    shown = np.flatnonzero(~v.control[ids])
    first = shown[np.unique(np.repeat(np.arange(len(counts)), counts)[shown], return_index=True)[1]]
    cut = first[v.spaced[ids[first]]]
    start[cut] += 1
    length[cut] -= 1
    data = v.surface[_take_ranges(start, length)]
    offsets = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(counts))]
    raw = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))
        return pa.array([x.decode("utf-8", "each-byte") for x in raw.to_pylist()], pa.large_string())


def encode_and_decode(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded`` of every document.

    No begin or end ids are added.  NULL and empty texts give no ids and an
    empty text.  Rows stay as many as they are, whatever their ids, and other
    columns are not read.  The model file is read once, where the job starts."""
    # Plain arrays, because workers can't import this module to load its classes.
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        SimpleNamespace(**vars(Vocabulary(model_path))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            size = pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_numpy(False)
            part = np.cumsum(size) >> 21
            for begin, rows in zip(*np.unique(part, return_index=True, return_counts=True)[1:]):
                piece = batch.slice(begin, rows)
                ids, counts = encoder.encode([t or "" for t in piece.column(1).to_pylist()])
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                     decode(ids, counts, encoder.vocabulary).cast(pa.string())],
                    names=["doc_id", "token_ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, token_ids array<int>, decoded string")


def encoded_document_digests(spark, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of ids, digest of the ids and digest of the decoded text of every
    document.  ``model_path`` defaults to the 32,000-piece model in the folder
    that the environment variable TOKENIZER_DIR names."""
    import os
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_path)
    return done.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
