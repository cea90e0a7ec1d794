"""Made-up web pages with marked articles, to train the main-text model.

Crawls come without labels, so the model learns from pages put together here: the
usual parts of a site in many layouts, with filler words for text.  ``data-keep``
marks what belongs to the article (1) and what does not (0)."""

from __future__ import annotations

from random import Random

# Names that sites give to the parts of their pages.
NAMES = {
    "article": ["article", "content", "post", "entry-content", "story-body", "main-text", "post-body", "article__body"],
    "menu": ["nav", "navbar", "menu", "main-menu", "header", "masthead", "breadcrumbs", "top-bar", "site-header"],
    "footer": ["footer", "site-footer", "copyright", "legal", "bottom"],
    "side": ["sidebar", "widget", "related", "recommended", "popular-posts", "more-stories", "share-buttons", "tags"],
    "advert": ["ad", "ads", "advert", "sponsored", "banner", "promo", "ad-slot"],
    "notice": ["cookie-notice", "consent", "gdpr-banner", "newsletter", "popup", "alert", "subscribe-box"],
    "comments": ["comments", "comment-list", "replies", "discussion", "reader-comments", "respond"],
    "frame": ["container", "wrapper", "page", "row", "layout", "site", "inner"],
}
TAGS = {"menu": ["nav", "header"], "footer": ["footer"], "side": ["aside"], "comments": ["section"],
        "article": ["article", "main", "section"]}


class _Writer:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def words(self, least: int, most: int) -> str:
        r = self.random
        return " ".join("".join(r.choices("aeinorst lmdcué".replace(" ", ""), k=r.randint(1, 10)))
                        for _ in range(r.randint(least, most)))

    def prose(self) -> str:
        """A paragraph: mostly a few sentences, sometimes a word or two."""
        r = self.random
        if r.random() < 0.15:
            return self.words(1, 2).capitalize() + "."
        count = r.choice([1, 1, 2, 3, 4, 6, 9])
        text = " ".join(self.words(1, r.choice([3, 12, 25])).capitalize() + r.choice("..?!") for _ in range(count))
        if r.random() < 0.15:
            text += f' <a href="/x">{self.words(1, 4)}</a> {self.words(1, 8)}.'
        return f"<b>{text}</b>" if r.random() < 0.1 else text

    def links(self) -> str:
        r = self.random
        items = [f'<a href="/{n}">{self.words(1, r.choice([1, 2, 8]))}</a>' for n in range(r.randint(2, 12))]
        if r.random() < 0.7:
            return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
        return r.choice([" ", " | ", "<br>"]).join(items)

    def box(self, part: str, inner: str, keep: int | None = None, named: float = 0.75) -> str:
        """An element for a part of the page, whose tag or name often says which."""
        r = self.random
        tag = r.choice(TAGS[part]) if part in TAGS and r.random() < 0.5 else "div"
        name = ""
        if r.random() < named:
            name = f' {r.choice(["class", "class", "id"])}="{r.choice(NAMES[part])}"'
        elif r.random() < 0.4:
            name = f' class="{"".join(r.choices("bcdfgxz", k=3))}{r.randint(1, 99)}"'
        mark = "" if keep is None else f' data-keep="{keep}"'
        return f"<{tag}{name}{mark}>{inner}</{tag}>"

    def form(self) -> str:
        return f'<form data-keep="0"><label>{self.words(1, 4)}</label><input><textarea></textarea>' \
               f"<button>{self.words(1, 2)}</button></form>"

    def advert(self) -> str:
        return self.box("advert", self.random.choice([self.words(3, 15) + ".", self.prose(), self.links()]), 0, 0.95)

    def notice(self) -> str:
        return self.box("notice", f"<p>{self.words(5, 30)}.</p><button>{self.words(1, 2)}</button>", 0, 0.95)

    def article(self) -> str:
        r = self.random
        parts = [f"<h1>{self.words(2, 12)}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.choice([0, 1, 1, 2, 4, 8, 15])):
            kind = r.random()
            if kind < 0.75:
                parts.append(f"<p>{self.prose()}" + r.choice(["</p>", "</p>", ""]))
            elif kind < 0.8:
                parts.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.85:
                parts.append("<ul>" + "".join(f"<li>{self.prose()}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
            elif kind < 0.88:
                parts.append(f"<blockquote><p>{self.prose()}</p></blockquote>")
            elif kind < 0.91:
                row = lambda: "".join(f"<td>{self.words(1, 3)}</td>" for _ in range(3))
                parts.append("<table>" + "".join(f"<tr>{row()}</tr>" for _ in range(r.randint(2, 5))) + "</table>")
            elif kind < 0.94:
                parts.append(f"<div>{self.prose()}<br><br>{self.prose()}</div>")
            else:
                parts.append(r.choice([self.advert, self.notice, self.form, lambda: self.box(
                    "side", self.links(), 0)])())
        return self.box("article", "".join(parts), 1)

    def comments(self) -> str:
        r = self.random
        each = [f"<{t}><span>{self.words(1, 2)}</span><p>{self.prose()}</p></{t}>"
                for t in r.choices(["div", "li"], k=r.randint(1, 8))]
        return self.box("comments", f"<h3>{self.words(1, 3)}</h3>{''.join(each)}{self.form()}", 0, 0.95)

    def page(self) -> str:
        r = self.random
        maybe = lambda chance, part: part() if r.random() < chance else ""
        top = maybe(0.25, self.notice) + maybe(0.9, lambda: self.box("menu", self.links(), 0)) + maybe(0.4, self.advert)
        side = maybe(0.5, lambda: self.box("side", f"<h3>{self.words(1, 4)}</h3>{self.links()}" + maybe(
            0.4, lambda: f"<p>{self.prose()}</p>"), 0, 0.9))
        middle = self.article() + maybe(0.35, self.comments)
        middle = side + middle if r.random() < 0.3 else middle + side
        for _ in range(r.randint(0, 3)):
            middle = self.box("frame", middle)
        bottom = maybe(0.9, lambda: self.box("footer", r.choice([
            f"&copy; {self.words(1, 4)} &middot; {self.words(2, 30)}.", self.links(), f"<p>{self.prose()}</p>"]), 0, 0.9))
        return f"<html><body>{top}{middle}{bottom}</body></html>"


def marked_pages(count: int, seed: int = 11) -> list[str]:
    """``count`` pages with ``data-keep`` marks; the same for the same seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
