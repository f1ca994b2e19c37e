"""A tolerant reader of HTML pages: a tree of elements and the text blocks in them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

HIDDEN = ("script", "style", "noscript", "template", "svg", "textarea", "select", "iframe", "object", "title", "head")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a start tag closes when they are still open, up to the named container.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "html", "body"}
PARAGRAPH_SCOPE = BLOCKS - {"p"}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Block(NamedTuple):
    """Text between two block boundaries, and the element it stands in."""

    element: int
    text: str


@dataclass
class Page:
    """Elements in page order (tag, names from class, id and role, parent), and the text blocks."""

    tags: list[str] = field(default_factory=lambda: [""])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    blocks: list[Block] = field(default_factory=list)


def _close(stack: list[int], page: Page, tags: set[str] | frozenset[str], scope: set[str] | frozenset[str]) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        tag = page.tags[stack[depth]]
        if tag in tags:
            del stack[depth:]
            return
        if tag in scope:
            return


def read_page(source: str | None) -> Page:
    """Parse a page. Unclosed, crossed and cut-off tags are mended the way browsers do it."""
    page, stack, words, at = Page(), [0], [], 0
    source = source or ""

    def flush() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            holder = next((e for e in reversed(stack) if page.tags[e] in BLOCKS), 0)
            page.blocks.append(Block(holder, text))
        words.clear()

    for token in TOKEN.finditer(source):
        words.append(source[at : token.start()])
        at = token.end()
        tag = (token.group(3) or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            words.append(" ")
        if token.group(2):
            _close(stack, page, {tag}, frozenset() if tag in BLOCKS else PARAGRAPH_SCOPE)
            continue
        if tag in ENDS_PARAGRAPH:
            _close(stack, page, {"p"}, PARAGRAPH_SCOPE)
        if tag in CLOSES:
            _close(stack, page, *CLOSES[tag])
        if tag in VOID:
            continue
        page.tags.append(tag)
        page.names.append(" ".join("".join(m) for m in NAMES.findall(token.group(4))).lower() if "=" in token.group(4) else "")
        page.parents.append(stack[-1])
        if not token.group(4).rstrip().endswith("/") or tag in BLOCKS:
            stack.append(len(page.tags) - 1)
    words.append(source[at:])
    flush()
    return page


def visible_text(page: Page) -> str:
    """All text of the page, one block a line."""
    return "\n".join(block.text for block in page.blocks)
