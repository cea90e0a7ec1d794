"""Main text of web pages: the article without menus, adverts, comments and the like.

Boosted trees give each element of a page the odds that it holds article text, from
its tag, the words in its class and id, the density of its text, its depth and its
siblings.  The elements are then chosen together: nothing is kept inside an element
that is dropped, and of all such choices the likeliest is taken."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.boosted_trees import BoostedTrees, fit_trees
from caskflow.llm.page_layouts import marked_pages
from caskflow.llm.page_tree import INLINE, Page, read_page, text_of

TRAINING_PAGES = 1_000
PAGES_AT_ONCE = 200

# Tags that say alike what an element is for.
KINDS = ["article main", "section", "div", "p", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "a", "nav menu",
         "header", "footer", "aside", "table tbody thead tr td th", "form fieldset input label button select textarea",
         "figure figcaption", "blockquote pre", "html body #page"]
# Words in class, id and role that say alike what an element is for.
WORDS = ["article content post entry story body text main prose",
         "nav navigation navbar menu breadcrumb breadcrumbs header masthead topbar toolbar pagination pager",
         "footer bottom copyright legal imprint",
         "sidebar side aside widget related recommended popular trending more share sharing social tags teaser",
         "ad ads advert adverts advertisement sponsor sponsored promo promotion banner affiliate",
         "cookie cookies consent notice gdpr privacy popup modal overlay alert newsletter subscribe signup login",
         "comment comments reply replies respond discussion disqus thread feedback reviews"]
_KIND = {tag: number for number, tags in enumerate(KINDS) for tag in tags.split()}
_WORD = {word: 1 << number for number, words in enumerate(WORDS) for word in words.split()}
# Kinds whose presence above an element matters.
_ABOVE = {_KIND[t]: 1 << (len(WORDS) + n) for n, t in enumerate(
    ["article", "nav", "header", "footer", "aside", "form", "li", "a"])}
_LINK = _ABOVE[_KIND["a"]]


def element_features(page: Page) -> np.ndarray:
    """One row per element of a page."""
    count = len(page.tag)
    kind = [_KIND.get(tag, len(KINDS) + (tag in INLINE)) for tag in page.tag]
    own, above = [0] * count, [0] * count
    for node, names in enumerate(page.names):
        for name in names:
            own[node] |= _WORD.get(name, 0)
        if node:
            above[node] = above[page.parent[node]] | own[page.parent[node]] | _ABOVE.get(kind[page.parent[node]], 0)
    sums = np.zeros((count + 1, 7))
    for node, text in page.texts:
        if text:
            length = len(text)
            linked = (above[node] | _ABOVE.get(kind[node], 0)) & _LINK
            sums[node + 1, :4] += (length, length if linked else 0, text.count(" "), text.count(".") + text.count(","))
            sums[node + 1, 4] += 1
    kind, parent, end = np.array(kind), np.array(page.parent), np.array(page.end)
    parent[0] = 0
    sums[1:, 5], sums[1:, 6] = 1, kind == _KIND["p"]
    sums = sums.cumsum(axis=0)
    chars, linked, spaces, stops, pieces, elements, paragraphs = (sums[end] - sums[:-1]).T
    some = np.maximum(chars, 1)
    siblings = np.bincount(parent, minlength=count)[parent]
    _, group, alike = np.unique(parent * (len(KINDS) + 2) + kind, return_inverse=True, return_counts=True)
    rest = np.bincount(parent, chars, minlength=count)[parent]
    bits = lambda values, width: (np.array(values)[:, None] >> np.arange(width)) & 1
    return np.column_stack([
        kind[:, None] == np.arange(len(KINDS) + 2), bits(own, len(WORDS)), bits(above, len(WORDS) + len(_ABOVE)),
        np.log1p(chars), linked / some, spaces / some, stops / some, chars / np.maximum(pieces, 1),
        chars / elements, np.log1p(paragraphs), page.depth, chars / max(chars[0], 1), chars / np.maximum(chars[parent], 1),
        sums[:-1, 0] / max(chars[0], 1), np.log1p(siblings), alike[group] / siblings,
        chars * siblings / np.maximum(rest, 1)]).astype(np.float32)


def fit_pages(pages: list[str]) -> BoostedTrees:
    """Learn from pages whose elements are marked ``data-keep="1"`` (article) or
    ``"0"`` (anything else); marks hold for all elements inside.  An element counts as
    article when it holds any article text."""
    rows, labels = [], []
    for page in map(read_page, pages):
        held = np.zeros((len(page.tag) + 1, 2))
        for node, text in page.texts:
            if text and text.strip():
                held[node + 1] += (1, bool(page.keep[node]))
        texts, kept = np.diff([held.cumsum(axis=0)[:-1], held.cumsum(axis=0)[page.end]], axis=0)[0].T
        rows.append(element_features(page)[texts > 0])
        labels.append((kept > 0)[texts > 0])
    return fit_trees(np.concatenate(rows), np.concatenate(labels).astype(float))


@cache
def default_model() -> BoostedTrees:
    """The model learned from ``TRAINING_PAGES`` made-up pages in many layouts."""
    return fit_pages(marked_pages(TRAINING_PAGES))


def choose(page: Page, odds: list[float]) -> list[bool]:
    """The likeliest set of kept elements in which none lies inside a dropped one."""
    gain, parent = list(odds), page.parent
    for node in range(len(gain) - 1, 0, -1):
        if gain[node] > 0:
            gain[parent[node]] += gain[node]
    kept = [True] * len(gain)
    for node in range(1, len(gain)):
        kept[node] = kept[parent[node]] and gain[node] > 0
    return kept


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page."""
    found = []
    for first in range(0, len(pages), PAGES_AT_ONCE):
        trees = [read_page(html) for html in pages[first:first + PAGES_AT_ONCE]]
        odds = model.log_odds(np.concatenate([element_features(page) for page in trees])).tolist()
        at = 0
        for page in trees:
            found.append(text_of(page, choose(page, odds[at:at + len(page.tag)])))
            at += len(page.tag)
    return found


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every page.

    White space in a block is one space, and so is the gap between blocks.  NULL and
    empty pages, and pages without an article, have an empty text.  Repeated rows are
    read each, and other columns are not."""
    model = model or default_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(first, PAGES_AT_ONCE)
                texts = main_texts(part.column(2).to_pylist(), model)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", F.col("html"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def main_text_of_pages(spark, sf_dir: str) -> DataFrame:
    """Main text of every page under ``sf_dir``."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
