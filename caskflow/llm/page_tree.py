"""The elements and texts of a web page, read in one pass over its markup.

Pages are read as browsers do in the points that matter for text: comments, scripts
and styles are no text, a new paragraph or list item ends the open one, and unclosed
elements end with their parent."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Elements without content, and elements whose content is never shown as text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSHOWN = set("head script style template noscript iframe object svg math canvas audio video".split())
RAW = set("script style title textarea iframe noscript".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var".split())
# What the start of an element ends: elements of these kinds that are still open ...
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
# ... but none outside the nearest of these.
SCOPES = set("ul ol dl table select html body".split())

_TAG = re.compile(r"<(?:!--|([!?])|(/?)([a-zA-Z][^\s/>]*))")
_ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
_NAMED = re.compile(r"""(?<![^\s"'/])(class|id|role|data-keep)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Elements in page order.  ``end`` is the number of the first element after an
    element's content.  ``texts`` holds (element, text) pairs; a text of None is a
    place where a block begins or ends."""

    tag: list[str] = field(default_factory=lambda: ["#page"])
    parent: list[int] = field(default_factory=lambda: [-1])
    end: list[int] = field(default_factory=lambda: [0])
    depth: list[int] = field(default_factory=lambda: [0])
    names: list[frozenset] = field(default_factory=lambda: [frozenset()])
    keep: list[bool | None] = field(default_factory=lambda: [None])
    texts: list[tuple[int, str | None]] = field(default_factory=list)


def _attributes(text: str, inherited: bool | None) -> tuple[frozenset, bool | None]:
    """Words in the class, id and role of an element, and its ``data-keep`` mark,
    which training pages use to say what belongs to the article."""
    words, keep = [], inherited
    for name, *values in _NAMED.findall(text):
        value = "".join(values)
        if name.lower() == "data-keep":
            keep = value == "1"
        else:
            words += [w.lower() for w in _WORDS.findall(value)]
    return frozenset(words), keep


def read_page(html: str | None) -> Page:
    """The tree of a page; NULL and empty pages have one element without text."""
    page, html = Page(), html or ""
    stack, places, blocks, unshown = [0], defaultdict(list), [0], []
    at, size = 0, len(html)

    def close(down_to: int) -> None:
        while len(stack) > down_to:
            node = stack.pop()
            page.end[node] = len(page.tag)
            places[page.tag[node]].pop()
            if blocks[-1] == len(stack):
                blocks.pop()
                page.texts.append((page.parent[node], None))
            if unshown and unshown[-1] == node:
                unshown.pop()

    while at < size:
        found = _TAG.search(html, at)
        start = found.start() if found else size
        if start > at and not unshown:
            page.texts.append((stack[-1], unescape(html[at:start])))
        if not found:
            break
        at = found.end()
        special, closing, name = found.groups()
        if name is None:
            stop = html.find(">" if special else "-->", at)
            at = size if stop < 0 else stop + (1 if special else 3)
            continue
        stop = _ATTRIBUTES.match(html, at).end()
        if html[stop:stop + 1] != ">":
            # A quote is never closed: the tag ends at the next bracket.
            stop = html.find(">", stop)
            stop = size if stop < 0 else stop
        attributes, at, name = html[at:stop], stop + 1, name.lower()
        if closing:
            place = places[name][-1] if places[name] else 0
            # The end of an inline element does not end a block around the text.
            if place and (name not in INLINE or place > blocks[-1]):
                close(place)
            continue
        if name == "br":
            page.texts.append((stack[-1], " "))
        if name in VOID:
            continue
        if name not in INLINE and places["p"] and places["p"][-1] > max(
                [0, *(places[t][-1] for t in ("table", "button") if places[t])]):
            close(places["p"][-1])
        if name in ENDS:
            scope = max([0, *(places[t][-1] for t in SCOPES if places[t])])
            outer = min((places[t][-1] for t in ENDS[name] if places[t] and places[t][-1] > scope), default=0)
            if outer:
                close(outer)
        node = len(page.tag)
        names, keep = _attributes(attributes, page.keep[stack[-1]]) if attributes else (
            frozenset(), page.keep[stack[-1]])
        page.tag.append(name)
        page.parent.append(stack[-1])
        page.end.append(0)
        page.depth.append(len(stack))
        page.names.append(names)
        page.keep.append(keep)
        places[name].append(len(stack))
        if name not in INLINE:
            blocks.append(len(stack))
            page.texts.append((stack[-1], None))
        if name in UNSHOWN:
            unshown.append(node)
        stack.append(node)
        if name in RAW:
            stop = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
            stop = stop.start() if stop else size
            if not unshown:
                page.texts.append((node, unescape(html[at:stop])))
            at = stop
    page.end[0] = len(page.tag)
    for node in stack:
        page.end[node] = len(page.tag)
    return page


def text_of(page: Page, kept) -> str:
    """The texts of the kept elements: white space in a block is one space, and
    so is the gap between blocks."""
    parts = [" " if text is None else text for node, text in page.texts if text is None or kept[node]]
    return " ".join("".join(parts).split())
