"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Their element trees are aligned by simple tree
matching: two trees match if their roots do, and their children are matched in order so
that as many elements as possible find a partner. Folding all pages of a host into one
tree this way gives its wrapper. Text that an element had on every page is part of the
template; text that varied fills a slot for content. Copies of one page, or versions of it
that differ little, say nothing about the template: text counts only if different pages share it.

Every task folds its own pages first, so only one small tree a host and task is moved,
whatever share of the pages a host has. Pages themselves never move.

The wrapper chooses the text of every page. What it chose is then checked by tag and name:
menus, forms, notices, adverts, comments and the like are left out even where they vary, and
so is what stands outside the article element (or main element), where a page has one.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.page_tree import Block, Page, read_page
from ledgerloom.session import stored

LEFT_OUT_TAGS = frozenset("nav aside footer form button dialog menu label".split())
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu\w*|breadcrumbs?|sidebar\w*|footer\w*|related|share|social|comments?|disqus|replies|complementary|contentinfo|search)(?:$|[\s_-])"
)
MAIN_NAMES = re.compile(r"(?:^|\s)(?:main|articlebody)(?:$|\s)")

#: Levels of elements that are told apart.
DEEPEST = 100
#: Samples of a page's text, and the share of them that must vary between pages that are not copies or versions of one.
SAMPLES = 16
LEAST_VARIED = 0.3
VARIED = -1

Tree = tuple  # (tag, (child trees...)); equal neighbours are one


def outline(page: Page) -> tuple[Tree, list[int]]:
    """The page's elements as a tree, and the tree position of each element.

    What is nested deeper than DEEPEST has the position of the element around it.
    """
    children: dict[int, list[int]] = {}
    depth = [0] * len(page.tags)
    for element, parent in enumerate(page.parents[1:], 1):
        depth[element] = depth[parent] + 1
        if depth[element] <= DEEPEST:
            children.setdefault(parent, []).append(element)

    trees: list[Tree] = [()] * len(page.tags)
    for element in range(len(page.tags) - 1, -1, -1):
        below = [trees[c] for c in children.get(element, ())]
        trees[element] = (page.tags[element], tuple(t for i, t in enumerate(below) if i == 0 or t != below[i - 1]))
    place, stack = [0] * len(page.tags), [(0, 0)]
    while stack:
        element, at = stack.pop()
        place[element] = at
        here, before = at + 1, None
        for child in children.get(element, ()):
            if before is not None and trees[child] != before:
                here += count(before)
            stack.append((child, here))
            before = trees[child]
    for element, parent in enumerate(page.parents):
        if depth[element] > DEEPEST:
            place[element] = place[parent]
    return trees[0], place


@lru_cache(maxsize=100_000)
def count(tree: Tree) -> int:
    return 1 + sum(count(c) for c in tree[1])


@lru_cache(maxsize=100_000)
def matched(a: Tree, b: Tree) -> int:
    """Simple tree matching: the largest number of elements that find a partner, in order, under partners."""
    if a[0] != b[0]:
        return 0
    if a == b:
        return count(a)
    return 1 + _table(a[1], b[1])[-1][-1]


def _table(left: tuple, right: tuple) -> list[list[int]]:
    table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + matched(a, b))
    return table


def _shift(tree: Tree, side: int, start: int) -> list[tuple[int | None, int | None]]:
    return [(start + i, None) if side == 0 else (None, start + i) for i in range(count(tree))]


@lru_cache(maxsize=20_000)
def align(a: Tree, b: Tree) -> tuple[Tree, tuple[tuple[int | None, int | None], ...]]:
    """One tree that holds both, and for each of its positions the partners' positions in a and b."""
    tree, origin = _align(a, b, 0, 0)
    return tree, tuple(origin)


def _align(a: Tree, b: Tree, at_a: int, at_b: int) -> tuple[Tree, list[tuple[int | None, int | None]]]:
    table = _table(a[1], b[1])
    i, j, steps = len(a[1]), len(b[1]), []
    while i or j:
        if i and j and (m := matched(a[1][i - 1], b[1][j - 1])) and table[i][j] == table[i - 1][j - 1] + m:
            i, j = i - 1, j - 1
            steps.append((i, j))
        elif i and table[i][j] == table[i - 1][j]:
            i -= 1
            steps.append((i, None))
        else:
            j -= 1
            steps.append((None, j))
    origin, children = [(at_a, at_b)], []
    next_a, next_b = at_a + 1, at_b + 1
    for i, j in reversed(steps):
        if j is None:
            child, more = a[1][i], _shift(a[1][i], 0, next_a)
        elif i is None:
            child, more = b[1][j], _shift(b[1][j], 1, next_b)
        else:
            child, more = _align(a[1][i], b[1][j], next_a, next_b)
        next_a += count(a[1][i]) if i is not None else 0
        next_b += count(b[1][j]) if j is not None else 0
        children.append(child)
        origin += more
    return (a[0], tuple(children)), origin


def _checks(page: Page) -> list[int]:
    """A checksum for each block, of its text and how often the page has it: a number that fills many cells is no template."""
    often = Counter(b.text for b in page.blocks)
    return [crc32(f"{often[b.text]} {b.text}".encode("utf-8", "replace")) for b in page.blocks]


class Wrapper:
    """A host's tree with, for each position, what all pages that have it share.

    shared holds the checksums of the texts they all have in that element, at any depth: elements
    of one kind in a varying row, such as paragraphs, cannot always be told apart. samples holds checksums of
    texts from anywhere on these pages, 0 for none and VARIED where the pages differ. Folding
    in a page again changes neither.
    """

    def __init__(self, tree: Tree, shared: list[frozenset[int]], samples: list[tuple[int, ...]]):
        self.tree, self.shared, self.samples = tree, shared, samples

    @classmethod
    def of_page(cls, page: Page) -> Wrapper:
        tree, place = outline(page)
        texts: list[set[int]] = [set() for _ in range(count(tree))]
        sample = [0] * SAMPLES
        for block, check in zip(page.blocks, _checks(page)):
            element = block.element
            while element >= 0:
                texts[place[element]].add(check)
                element = page.parents[element]
            sample[check % SAMPLES] = max(sample[check % SAMPLES], check)
        return cls(tree, [frozenset(t) for t in texts], [tuple(sample)] * len(texts))

    def fold(self, other: Wrapper) -> Wrapper:
        tree, origin = align(self.tree, other.tree)
        shared, samples, met = [], [], {}
        for i, j in origin:
            if i is None or j is None:
                one, at = (other, j) if i is None else (self, i)
                shared.append(one.shared[at])
                samples.append(one.samples[at])
                continue
            pair = self.samples[i], other.samples[j]
            if pair not in met:
                met[pair] = tuple(a if a == b else VARIED for a, b in zip(*pair))
            shared.append(self.shared[i] & other.shared[j])
            samples.append(met[pair])
        return Wrapper(tree, shared, samples)

    def to_json(self) -> str:
        kinds = {s: n for n, s in enumerate(dict.fromkeys(self.samples))}
        return json.dumps([self.tree, [sorted(s) for s in self.shared], list(kinds), [kinds[s] for s in self.samples]], separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Wrapper:
        tree, shared, kinds, samples = json.loads(text)
        kinds = [tuple(k) for k in kinds]
        return cls(_tuples(tree), [frozenset(s) for s in shared], [kinds[n] for n in samples])

    @cached_property
    def template(self) -> list[frozenset[int]]:
        """For each position, the checksums of texts that different pages share."""
        differ = {s: s.count(VARIED) >= LEAST_VARIED * (SAMPLES - s.count(0)) and VARIED in s for s in set(self.samples)}
        return [texts if differ[s] else frozenset() for texts, s in zip(self.shared, self.samples)]

    def slots(self, page: Page) -> list[Block]:
        """The page's blocks that are not part of the template."""
        tree, place = outline(page)
        template = {j: self.template[i] for i, j in align(self.tree, tree)[1] if i is not None and j is not None}
        known: list[frozenset[int]] = []
        for at, parent in zip(place, page.parents):
            here = template.get(at, frozenset())
            known.append(here | known[parent] if parent >= 0 else here)
        return [b for b, check in zip(page.blocks, _checks(page)) if check not in known[b.element]]


def _tuples(tree: list) -> Tree:
    return (tree[0], tuple(_tuples(c) for c in tree[1]))


@lru_cache(maxsize=1000)
def _opened(wrapper: str) -> Wrapper:
    return Wrapper.from_json(wrapper)


def main_text(source: str | None, wrapper: Wrapper | None = None) -> str:
    """The article of a page, one block a line; empty if there is none."""
    page = read_page(source)
    dropped, main = [False], [False]
    for tag, names, parent in zip(page.tags[1:], page.names[1:], page.parents[1:]):
        inside = main[parent]
        off = tag in LEFT_OUT_TAGS or (tag == "header" and not inside) or bool(names and LEFT_OUT_NAMES.search(names) and tag != "body")
        dropped.append(dropped[parent] or off)
        main.append(inside or tag in ("article", "main") or bool(names and MAIN_NAMES.search(names)))
    bounded = any(main[b.element] and not dropped[b.element] for b in page.blocks)
    blocks = page.blocks if wrapper is None else wrapper.slots(page)
    blocks = [b for b in blocks if not dropped[b.element] and (main[b.element] or not bounded)]
    return "\n".join(b.text for b in blocks)


def host_of(url: str):
    """The host part of a URL column in lower case; NULL if there is none."""
    return F.lower(F.nullif(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def induce_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row per host with its wrapper as JSON, from all of its pages."""

    def fold_pages(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, source in zip(batch["host"], batch["html"]):
                one = Wrapper.of_page(read_page(source))
                found[host] = found[host].fold(one) if host in found else one
        if found:
            yield pd.DataFrame({"host": list(found), "wrapper": [w.to_json() for w in found.values()]})

    def fold_wrappers(group: pd.DataFrame) -> pd.DataFrame:
        whole, *rest = map(Wrapper.from_json, sorted(group["wrapper"]))
        for one in rest:
            whole = whole.fold(one)
        return pd.DataFrame({"host": group["host"][:1], "wrapper": [whole.to_json()]})

    known = pages.select(host_of(url).alias("host"), F.col(html).alias("html")).where("host is not null and html is not null")
    schema = "host string, wrapper string"
    # A group has one small tree for each task that read the host's pages.
    return known.mapInPandas(fold_pages, schema).groupBy("host").applyInPandas(fold_wrappers, schema)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """The pages with a column of their main text in place of the HTML.

    Character references are decoded, white space inside a block is one space, blocks are
    joined by line ends in page order. NULL and empty pages give an empty text. Pages
    without a host are read without a wrapper.
    """

    @F.pandas_udf("string")
    def extract(sources: pd.Series, wrappers: pd.Series) -> pd.Series:
        return pd.Series([main_text(s, _opened(w) if w else None) for s, w in zip(sources, wrappers)], dtype=object)

    # Stored, the wrappers have a known size: Spark sends them to the pages if they are small, and splits hot hosts if not.
    wrappers = stored(induce_wrappers(pages, url, html), "wrappers")
    # The page's own columns stay apart, whatever their names are.
    kept = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in (html, text)]).alias("page")
    joined = pages.select(kept, host_of(url).alias("host"), F.col(html).alias("html")).join(wrappers, "host", "left")
    return joined.select("page.*", extract("html", "wrapper").alias(text))
