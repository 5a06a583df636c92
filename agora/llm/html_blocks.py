"""Splitting a web page into its leaf blocks: runs of text not broken by a block element."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>
    |<(?P<raw>script|style|noscript|template|title|svg|iframe)(?=[\s/>]|\Z).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
    |<[!?/][^>]*>?
    |(?P<text>[^<]+|<)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

#: Elements within a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of their own kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())


#: Names in a block's path at most, those nearest to it.
NEAREST = 40


class Block(NamedTuple):
    path: tuple[str, ...]  # tag names and words of class, id and role, from the outside in
    text: str
    linked: int  # characters inside links


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks in order, character references decoded and white space runs made one space.

    Time grows in proportion to the page, however broken it is: behind the last
    ``>`` no tag can end, so all of it is text, and an end tag without an open
    element isn't looked for.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(stack[-1][1] if stack else (), text, linked))
        parts.clear()
        linked = 0

    last = page.rfind(">")
    for token in _TOKEN.finditer(page):
        text = token["text"]
        unfinished = text == "<" and token.start() > last
        if text is not None:
            text = page[token.start() :] if unfinished else text
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked += len(text)
            if unfinished:
                break
            continue
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        closes = bool(token["close"])
        if tag in INLINE:
            if tag == "a":
                links = 0 if closes else 1
            continue
        end_block()
        links = 0
        if tag in VOID:
            continue
        if closes:
            if opened[tag]:
                while (ended := stack.pop()[0]) != tag:
                    opened[ended] -= 1
                opened[tag] -= 1
            continue
        if stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in SIBLINGS):
            opened[stack.pop()[0]] -= 1
        opened[tag] += 1
        attributes = token["attributes"]
        names = _WORD.findall(" ".join("".join(x) for x in _NAMES.findall(attributes)).lower()) if "=" in attributes else []
        stack.append((tag, (*(stack[-1][1] if stack else ()), tag, *("." + n for n in names))[-NEAREST:]))
    end_block()
    return blocks
