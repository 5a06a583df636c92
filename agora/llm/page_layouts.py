"""Made-up page layouts with known main text, to train the block labeller on.

Pages are put together from the sections that web pages commonly have.  Most
sections have the element and class names commonly given to them; the main text
often has none that tell, sits in nested wrappers or in a table cell, and then
only its neighbours and its own shape give it away.  Articles are made of made-up
words, the other sections partly of words that such sections have.
"""

from __future__ import annotations

from html import escape

import numpy as np

_MAIN = ["article", "main", "div.content", "div.post-body", "div.entry-content", "div.article-body", "section.story", "div#content", "div.text", "main.page"]
#: Names that say nothing; ``?`` stands for a random word.
_NEUTRAL = [
    "div", "div.?", "div#?", "section", "section.?", "div.wrapper div.col-8", "div.container div.row div.?", "div.? div.? div.?", "div.parser-output",
    "table tr td", "table.? tbody tr td.?", "center", "div.inner div",
]
_WRAPPERS = ["div#wrapper", "div.page", "div.container", "div.?", "div#? div.?", "table tr td", "div.site div.layout"]
_MENU = ["nav", "div.menu", "ul.navigation", "div#nav", "header nav", "div.breadcrumb", "div.topbar"]
_SMALL = [
    "div.ad", "div.advert", "div.sponsored", "aside", "aside.sidebar", "div.related", "div.widget", "div.cookie-notice", "div.banner",
    "div.newsletter", "div.share", "div.promo", "section.notice", "div.popup", "header", "div.header",
]
_COMMENTS = ["section.comments", "div#comments", "div.comment-list", "ol.comments"]
#: What menus, notices, adverts, forms and footers are about.
_COMMON = (
    "home about contact login register search subscribe newsletter cookies cookie accept privacy policy terms share follow tweet advertisement sponsored "
    "related read more next previous comments reply copyright rights reserved menu shop cart buy now free sign up your email password account help"
).split()
_FOOTER = ["footer", "div.footer", "div#footer", "footer.site"]


def made_words(rng: np.random.Generator, count: int = 4000) -> list[str]:
    """Pronounceable words of one to five syllables."""
    syllable = lambda: "bcdfghklmnprstvwz"[rng.integers(17)] + "aeiouy"[rng.integers(6)] + ["", "", "n", "r", "st"][rng.integers(5)]
    return ["".join(syllable() for _ in range(rng.integers(1, 6))) for _ in range(count)]


def _open(names: str, words: list[str], rng: np.random.Generator) -> tuple[str, str]:
    start, end = "", ""
    for name in names.split():
        tag, mark, value = name.partition("." if "." in name else "#")
        value = words[rng.integers(len(words))] if value == "?" else value
        start += f'<{tag} {"class" if mark == "." else "id"}="{value}">' if value else f"<{tag}>"
        end = f"</{tag}>" + end
    return start, end


def made_page(rng: np.random.Generator, words: list[str]) -> tuple[str, list[int]]:
    """A page and, for each of its blocks in order, whether it is main text."""
    out, labels = [], []

    def say(low: int, high: int, common: float = 0.0) -> str:
        from_common = rng.random() < common
        chosen = _COMMON if from_common else words
        return escape(" ".join(chosen[k] for k in rng.integers(0, len(chosen), rng.integers(low, high))))

    def add(html: str, main: int) -> None:
        out.append(html)
        labels.append(main)

    def section(names: list[str], fill) -> None:
        start, end = _open(names[rng.integers(len(names))], words, rng)
        out.append(start)
        fill()
        out.append(end)

    def links() -> None:
        for _ in range(rng.integers(2, 9)):
            add(f'<li><a href="/x">{say(1, 4, 0.5)}</a></li>', 0)

    def small() -> None:
        kind = rng.integers(4)
        if kind == 0:
            links()
        elif kind == 1:
            add(f"<form><label>{say(1, 5, 0.6)}</label><input></form>", 0)
        else:
            for _ in range(rng.integers(1, 3)):
                add([f"<p>{say(2, 40, 0.4)}</p>", f"<div>{say(2, 25, 0.4)}</div>"][rng.integers(2)], 0)

    def main() -> None:
        if rng.random() < 0.8:
            add(f"<h1>{say(1, 12)}</h1>", 1)
        for _ in range(rng.integers(1, 14)):
            kind = rng.random()
            if kind < 0.08:
                section(_SMALL[:2] + _SMALL[5:6], small)
            elif kind < 0.16:
                add(f"<ul><li>{say(1, 20)}</li></ul>", 1)
            elif kind < 0.24:
                add(f"<h2>{say(1, 6)}</h2>", 1)
            elif kind < 0.3:
                add(f"<blockquote>{say(3, 40)}</blockquote>", 1)
            elif kind < 0.4:
                add(f"<p><b>{say(1, 60)}<br></p>", 1)
            elif kind < 0.6:
                add(f"<p>{say(1, 5, 0.1)}</p>", 1)
            else:
                add(f"<p>{say(1, 120)}</p>", 1)

    def comments() -> None:
        for _ in range(rng.integers(1, 8)):
            add(f'<div class="comment"><p>{say(1, 60)}</p></div>', 0)

    wrapper = _open(_WRAPPERS[rng.integers(len(_WRAPPERS))], words, rng) if rng.random() < 0.5 else ("", "")
    for _ in range(rng.integers(0, 3)):
        section(_MENU, links)
    for _ in range(rng.integers(0, 3)):
        section(_SMALL, small)
    section(_NEUTRAL if rng.random() < 0.5 else _MAIN, main)
    if rng.random() < 0.4:
        section(_COMMENTS, comments)
    for _ in range(rng.integers(0, 3)):
        section(_SMALL, small)
    if rng.random() < 0.8:
        section(_FOOTER, lambda: add(f"<p>&copy; {say(1, 15)}</p>", 0) if rng.random() < 0.5 else add(f"&copy; {say(1, 15)}", 0))
    return "<html><body>" + wrapper[0] + "".join(out) + wrapper[1] + "</body></html>", labels
