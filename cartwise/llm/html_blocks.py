"""Text blocks of a web page in order, each with its tag path."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np

#: Attributes as a browser reads them: a quote opens a value only after "=". Nothing is read twice, and an open end reaches to the end of the page.
_ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+)*+"""
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?!svg(?=[\s/]){_ATTRIBUTES}(?<=/)>)(script|style|noscript|template|title|textarea|select|svg|iframe)(?=[\s/>]|\Z){_ATTRIBUTES}(?:>|\Z)"
    r".*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Tags that do not end a line of text.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base col embed hr img input link meta source track wbr br param".split())
#: Tags whose start ends an open paragraph or item of the same level.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Open tags at most; those nested deeper count as neighbours.
DEPTH = 128

PATH_CELLS, WORD_CELLS = 128, 32
FEATURES = PATH_CELLS + WORD_CELLS + 5


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int


def read_blocks(page: str | None) -> list[Block]:
    """Every piece of text between two block-level tags, with references decoded and white space folded.

    The path names the open block-level tags and the words of their ``class``,
    ``id`` and ``role``. Comments, scripts, styles and other unseen content
    are left out. Unclosed and misnested tags are closed where a browser would.
    """
    blocks, stack, parts, linked, in_link, at = [], [], [], 0, 0, 0
    page = page or ""

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(stack[-1][1] if stack else (), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = int(not closing)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        end_block()
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        while stack and (stack[-1][0] == "p" or stack[-1][0] in _SIBLINGS.get(tag, ())):
            stack.pop()
        if tag not in _VOID:
            del stack[DEPTH - 1 :]
            names = re.findall(r"[a-z]+", " ".join("".join(x) for x in _NAMES.findall(token[4])).lower()) if token[4] else []
            stack.append((tag, (*(stack[-1][1] if stack else ()), tag, *("." + n for n in names))))
    parts.append(page[at:])
    end_block()
    return blocks


_cells: dict[str, int] = {}


def _cell(word: str, n: int) -> int:
    if len(_cells) > 100_000:
        _cells.clear()
    if word not in _cells:
        _cells[word] = zlib.crc32(word.encode())
    return _cells[word] % n


def block_features(blocks: list[Block]) -> np.ndarray:
    """Per block: hashed tag path, hashed words, length, share of linked text, punctuation, place in the page."""
    x = np.zeros((len(blocks), FEATURES), np.float32)
    paths: dict[tuple[str, ...], np.ndarray] = {}
    for i, (path, text, linked) in enumerate(blocks):
        if path not in paths:
            row = paths[path] = np.zeros(PATH_CELLS, np.float32)
            for depth, name in enumerate(reversed(path)):
                row[_cell(name, PATH_CELLS)] += 1 / (1 + 0.1 * depth)
        x[i, :PATH_CELLS] = paths[path]
        words = Counter(text.lower().split())
        for word, count in words.items():
            x[i, PATH_CELLS + _cell(word, WORD_CELLS)] += count / words.total()
        x[i, -5:] = np.log1p(len(text)) / 5, linked / len(text), min(1, 10 * sum(map(text.count, ".,;!?")) / len(text)), i / len(blocks), 1
    return x
