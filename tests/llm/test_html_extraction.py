"""Main-text extraction: exact articles on the given pages, held-out layouts, odd markup."""

import re
from collections import Counter

import pytest

from caskflow.llm.html_extraction import choose, default_model, extract_main_text, main_texts
from caskflow.llm.page_layouts import marked_pages
from caskflow.llm.page_tree import read_page, text_of


def overlap(a, b):
    """F1 score of two texts as bags of words."""
    a, b = Counter(a.split()), Counter(b.split())
    return 2 * sum((a & b).values()) / (sum(a.values()) + sum(b.values())) if a or b else 1.0


def test_held_out_layouts():
    scores = []
    for html in marked_pages(150, seed=5):
        page = read_page(html)
        wanted = text_of(page, [bool(k) for k in page.keep])
        scores.append(overlap(main_texts([re.sub(r' data-keep="."', "", html)], default_model())[0], wanted))
    assert sum(scores) / len(scores) > 0.97


def test_given_pages_yield_their_articles(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    texts = {r.page_id: r for r in extract_main_text(pages).collect()}
    exact = 0
    for row in pages.collect():
        page, inside = read_page(row.html), [False]
        for node in range(1, len(page.tag)):
            inside.append(inside[page.parent[node]] or page.tag[node] == "article")
        found = texts[row.page_id]
        assert (found.url, found.n_chars) == (row.url, len(found.text))
        exact += found.text == text_of(page, inside)
    assert exact >= 0.98 * len(texts)


def test_a_page_with_comments_and_notices():
    # made-up page in the style of a news site
    prose = "The council met on Monday to talk about the bridge. It will be closed, they said, until May."
    html = f"""<html><head><title>x</title></head><body><div class="cookie-banner"><p>We use cookies.</p>
      <button>OK</button></div><div id="navbar"><a href="/">Home</a> <a href="/n">News</a></div>
      <div class="wrap"><div class="article-body"><h1>Bridge &amp; road</h1><p>{prose}</p><script>var a="<p>";</script>
      <div class="ad-slot">Buy now, pay later.</div><p>{prose}<p>{prose} caf&eacute;</div>
      <div class="sidebar"><ul><li><a href="/1">More</a><li><a href="/2">Less</a></ul></div>
      <div id="comments"><div class="comment"><p>I do not agree with this at all.</p></div>
      <form><textarea>Your view</textarea></form></div></div><footer>&copy; 2024 The Paper</footer></body></html>"""
    assert main_texts([html], default_model()) == [f"Bridge & road {prose} {prose} {prose} café"]


def test_nothing_is_kept_inside_a_dropped_element():
    page = read_page("<div><p>a</p><p>b</p></div><div><p>c</p></div>")
    assert choose(page, [0, -3, 2, 2, -3, 2]) == [True, True, True, True, False, False]
    assert choose(page, [0, 1, -1, 2, -1, -1]) == [True, True, False, True, False, False]


def test_odd_pages_and_columns(spark):
    rows = [(1, "u", None, "a"), (1, "u", "", "b"), (2, None, "  plain \n text ", "c"), (None, "v", "<!-- x", "d"),
            (3, "w", "<div>" * 30000, "e"), (4, "w", '<a href="' * 50000, "f")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(df)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.text) for r in got.collect()) == [
        (0, ""), (1, ""), (1, ""), (2, "plain text"), (3, ""), (4, "")]
    assert extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("html, text", [
    ("a<b>b</b>c<br>d<p>e\n\n f</p>g", "abc d e f g"), ("&lt;p&gt; &#233;&nbsp;x", "<p> é x"),
    ("<ul><li>a<li>b</ul>c", "a b c"), ("<style>p{}</style>x<script>'</div>'</script>y", "x y"),
    ('<a title="1>2">x</a><b y=\'">\'>z', "xz"), ("1 < 2 <3", "1 < 2 <3")])
def test_text_of_markup(html, text):
    page = read_page(html)
    assert text_of(page, [True] * len(page.tag)) == text
