"""Synthetic websites with varied layouts and ground-truth article text for each page."""

import random
from dataclasses import dataclass

from tests.llm.support import prose


@dataclass(frozen=True)
class Site:
    """A site layout. Unless ``declared``, boilerplate has no semantic tags or class names."""

    container: str
    headline: str
    paragraph: str
    declared: bool
    has_body: bool
    max_comments: int
    varying_furniture: bool

    @classmethod
    def draw(cls, seed: int) -> "Site":
        choice = random.Random(seed).choice
        return cls(
            container=choice(["article", "div", "main", "section"]),
            headline=choice(["h1", "h1", "h2", ""]),
            paragraph=choice(["p", "p", "div"]),
            declared=choice([True, False]),
            has_body=choice([True, False]),
            max_comments=choice([0, 3, 12]),
            varying_furniture=choice([True, False]),
        )

    def page(self, seed: int) -> tuple[str, str]:
        """Generate a page and return its HTML and expected article text."""
        rng = random.Random(seed)
        template_rng = rng if self.varying_furniture else random.Random(0)
        title = _words(rng, 3, 9) if self.headline else ""
        blocks = [self._block(rng, position) for position in range(rng.randint(1, 9))]
        body = "".join(html for html, _ in blocks)
        article = _element(self.headline, title) if title else ""
        article += _element("div", body, "k1") if self.has_body else body
        comments = "".join(
            _element(
                "div", f"<b>{_words(rng, 1, 2)}</b><p>{_words(rng, 8, 70)}</p>", "k2"
            )
            for _ in range(rng.randint(0, self.max_comments))
        )
        links = "".join(
            f"<li><a href=/>{_words(template_rng, 1, 2)}</a>" for _ in range(5)
        )
        teasers = "".join(
            f"<div><h3><a href=/>{_words(template_rng, 3, 6)}</a></h3><p>{_words(template_rng, 6, 15)}"
            "</div>"
            for _ in range(3)
        )
        middle = [
            _element(self.container, article, "k3"),
            self._part("section", "comments", f"<h3>Replies</h3>{comments}"),
            self._part("aside", "sidebar", teasers),
        ]
        parts = [
            self._part("div", "cookie", f"<p>{_words(template_rng, 15, 25)}</p>"),
            self._part(
                "header", "header", f"<h1><a href=/>The site</a></h1><ul>{links}</ul>"
            ),
            self._part("div", "advert", _words(template_rng, 5, 12)),
            _element("div", "".join(middle), "k4"),
            self._part("footer", "footer", f"&copy; {_words(template_rng, 5, 12)}"),
        ]
        return "".join(parts), " ".join([title, *(text for _, text in blocks)]).strip()

    def _block(self, rng: random.Random, position: int) -> tuple[str, str]:
        kind = (
            rng.choice(["h3", "ul", "blockquote", "table", *["text"] * 8])
            if position
            else ""
        )
        first = _words(rng, 2, 9)
        second = _words(rng, 2, 9)
        if kind == "ul":
            return f"<ul><li>{first}<li>{second}</ul>", f"{first} {second}"
        if kind == "table":
            return f"<table><tr><td>{first}<td>{second}</table>", f"{first} {second}"
        if kind in ("h3", "blockquote"):
            return _element(kind, first), first
        text = _words(rng, 15, 90)
        return (
            _element(self.paragraph, f"{text} <a href=/>{first}</a>"),
            f"{text} {first}",
        )

    def _part(self, tag: str, css_class: str, inner_html: str) -> str:
        if self.declared:
            return _element(tag, inner_html, css_class)
        return _element("div", inner_html, f"x{css_class[::2]}")


def _element(tag: str, inner_html: str, css_class: str = "") -> str:
    return f"<{tag} class='{css_class}'>{inner_html}</{tag}>"


def _words(rng: random.Random, min_words: int, max_words: int) -> str:
    return prose(rng.getrandbits(32), rng.randint(min_words, max_words))
