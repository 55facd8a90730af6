"""Web pages as sequences of text blocks, each with the elements around it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Elements that begin and end a block of text; all others run on within one.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# A new element of the first kind ends an open one of the second.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Elements whose text isn't part of what a page says; they can stand inside a block.
CONTROLS = frozenset("button noscript object select svg template".split())

# Scripts and the like hold no markup: they run to their own closing tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|iframe|textarea)\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>?",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NEXT_CONTROL = {tag: re.compile(rf"<(/?){tag}\b", re.IGNORECASE) for tag in CONTROLS}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """Text with single spaces, the elements around it from the outside in, and how many of its characters are links."""

    text: str
    path: tuple[tuple[str, ...], ...]
    linked: int


@lru_cache(20_000)
def element(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's tag, and the words in its class, id and role in lower case."""
    names = [word.lower() for found in _NAMES.findall(attributes) for word in _WORD.findall(" ".join(found))]
    return (tag, *names)


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without scripts, styles, comments and controls.

    Character references are decoded and white space becomes one space. Elements that
    are never closed end with what is around them, as in a browser. A control that closes itself, or that isn't
    closed before the next of its kind, hides nothing.
    """
    blocks: list[Block] = []
    open_elements: list[tuple[str, ...]] = []
    parts: list[str] = []
    links, linked, begin = 0, 0, 0
    hidden = None  # number of elements around the outermost open control

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(open_elements[:hidden]), min(linked, len(text))))
        parts.clear()
        linked = 0

    for found in _MARKUP.finditer(html):
        if found.start() > begin and hidden is None:
            parts.append(html[begin : found.start()])
            if links:
                linked += found.start() - begin
        begin = found.end()
        tag = found[3]
        if not tag:
            continue
        tag, closing = tag.lower(), bool(found[2])
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in CONTROLS:
            if closing:
                if any(entry[0] == tag for entry in open_elements[hidden:] if hidden is not None):
                    while open_elements.pop()[0] != tag:
                        pass
            elif not found[4].endswith("/") and (end := _NEXT_CONTROL[tag].search(html, begin)) and end[1]:
                hidden = len(open_elements) if hidden is None else hidden
                open_elements.append(element(tag, ""))
        elif tag in BLOCKS:
            close_block()
            if closing:
                if any(entry[0] == tag for entry in open_elements):
                    while open_elements.pop()[0] != tag:
                        pass
            elif tag != "hr":
                if open_elements and open_elements[-1][0] == "p":
                    open_elements.pop()
                while open_elements and open_elements[-1][0] in ENDS_OPEN.get(tag, ()):
                    open_elements.pop()
                open_elements.append(element(tag, found[4]))
        if hidden is not None and len(open_elements) <= hidden:
            hidden = None
    if hidden is None:
        parts.append(html[begin:])
    close_block()
    return blocks
