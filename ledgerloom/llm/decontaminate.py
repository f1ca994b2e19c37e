"""Finding and removing benchmark passages in training documents.

A benchmark item is contamination wherever ten of its consecutive words appear in a
document (or the whole item, if it is shorter). Each batch of a training shard gets an
FM-index; the windows of all items are searched in it together, occurrences are located
through sampled suffix positions, and overlapping ones merge into spans.

Only places that can hold a window are indexed: runs of words in which every pair of
neighbours also stands side by side in some item. All other places hold no window, so
nothing is lost, and the index stays far smaller than the text.

Documents never move between machines. The items are sent to them in blocks of bounded
size; a benchmark of many blocks is searched block after block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.fm_index import FMIndex

WINDOW_WORDS = 10
#: Characters of benchmark text sent to the tasks at a time.
BLOCK_CHARS = 20_000_000

FOUND = "n_words long, hits array<long>, items array<string>"
#: A word before lower-casing, for cutting by character position.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every byte that is in no word into a space.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_PAIR_TABLE = 1 << 22


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_BYTES).split() if text else []


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 1_000_003 + right) & (_PAIR_TABLE - 1)


class Windows:
    """The distinct windows of a block of items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text)]
            for start in range(max(1, len(words) - size + 1) if words else 0):
                owners.setdefault(tuple(words[start : start + size]), set()).add(item)
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = np.array([len(w) for w in owners], dtype=np.int64)
        self.phrases = np.zeros((len(owners), size), dtype=np.int64)
        self.beside = np.zeros(_PAIR_TABLE, dtype=bool)
        # The length of the shortest window with each word; no run can be short enough for word 0.
        self.shortest = np.full(len(self.numbers) + 1, np.iinfo(np.int64).max)
        for row, window in enumerate(owners):
            self.phrases[row, : len(window)] = window
            np.minimum.at(self.shortest, list(window), len(window))
        for column in range(size - 1):
            both = self.lengths > column + 1
            self.beside[_pairs(self.phrases[both, column], self.phrases[both, column + 1])] = True

    def _runs(self, words: np.ndarray) -> np.ndarray:
        """Which words stand in a run that is long enough for some window."""
        joined = self.beside[_pairs(words[:-1], words[1:])] & (words[:-1] > 0) & (words[1:] > 0)
        starts = np.flatnonzero(np.concatenate(([True], ~joined)))
        length = np.diff(np.append(starts, len(words)))
        enough = np.repeat(length, length) >= self.shortest[words]
        return np.repeat(np.logical_or.reduceat(enough, starts), length)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window number) of every occurrence in an array of word numbers, 0 for others."""
        none = np.zeros(0, dtype=np.int64)
        if not len(words) or not len(self.lengths):
            return none, none
        kept = np.flatnonzero(self._runs(words))
        if not len(kept):
            return none, none
        # A separator follows each run, wherever the next kept word is not linked to it.
        after, before = words[kept[1:]], words[kept[:-1]]
        cut = np.flatnonzero((np.diff(kept) > 1) | ~self.beside[_pairs(before, after)]) + 1
        symbols = np.append(np.insert(words[kept], cut, 0), 0)
        place = np.append(np.insert(kept, cut, -1), -1)
        index = FMIndex(symbols, len(self.numbers) + 1)
        low, high = index.search(self.phrases, self.lengths)
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return place[index.locate(rows)], window


def _search(texts: pd.Series, found: pd.DataFrame | None, windows: Windows) -> pd.DataFrame:
    """Adds the hits of one block of items to what earlier blocks have found."""
    lengths, numbers = [], []
    for text in texts:
        words = split_words(text)
        lengths.append(len(words))
        numbers.append(np.fromiter(map(windows.numbers.get, words, repeat(0)), np.int64, len(words)))
    ends = np.cumsum(np.array(lengths, dtype=np.int64) + 1)
    # A 0 after each document keeps runs inside it.
    joined = np.insert(np.concatenate(numbers), np.cumsum(lengths), 0) if numbers else np.zeros(0, dtype=np.int64)
    first, window = windows.find(joined)
    document = np.searchsorted(ends, first, side="right")
    hits: list[list[int]] = [[] for _ in lengths]
    items: list[set[str]] = [set() for _ in lengths]
    if found is not None:
        hits, items = [list(h) for h in found["hits"]], [set(i) for i in found["items"]]
    for doc, win in np.unique(np.stack((document, window), axis=1), axis=0).tolist():
        items[doc].update(windows.owners[win])
    spans = np.unique(np.stack((first, first + windows.lengths[window]), axis=1), axis=0) if len(first) else []
    starts = ends - np.array(lengths, dtype=np.int64) - 1
    touched: dict[int, list[tuple[int, int]]] = {}
    for a, b in np.asarray(spans, dtype=np.int64).reshape(-1, 2).tolist():
        doc = int(np.searchsorted(ends, a, side="right"))
        touched.setdefault(doc, []).append((a - int(starts[doc]), b - int(starts[doc])))
    for doc, more in touched.items():
        hits[doc] = merged(more + list(zip(hits[doc][::2], hits[doc][1::2])))
    return pd.DataFrame({"n_words": lengths, "hits": hits, "items": [sorted(i) for i in items]})


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping or touching spans joined, as a flat list start, end, start, end ..."""
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of at most BLOCK_CHARS characters (or one item, if that is longer)."""
    block, size = [], 0
    for item, words in items.select(F.coalesce(F.col(key).cast("string"), F.lit("")), text).toLocalIterator():
        if block and size + len(words or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words or "")
    yield block


def benchmark_hits(documents: DataFrame, items: DataFrame, text: str = "text", key: str = "item_id", item_text: str = "text") -> Column:
    """A column for ``documents`` that tells which of its words repeat benchmark items.

    It is a struct: n_words; hits, the numbers of hit words as start, end (exclusive),
    start, end ... without overlaps; and items, the sorted keys of the items found. NULL
    texts and items have no words and hit nothing. Items that share a key count as one,
    and items without a key are listed as an empty string.
    """
    context = documents.sparkSession.sparkContext
    found = None
    for block in _blocks(items, key, item_text):
        sent = context.broadcast(Windows(block))
        found = _first_search(sent)(F.col(text)) if found is None else _next_search(sent)(F.col(text), found)
    return found


def _first_search(sent):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        return _search(texts, None, sent.value)

    return search


def _next_search(sent):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
        return _search(texts, found, sent.value)

    return search


def _cut(text: str | None, hits) -> str | None:
    if text is None or not len(hits):
        return text
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, end in zip(hits[::2], hits[1::2]):
        kept.append(text[at : words[first][0]])
        at = words[end - 1][1]
    return "".join(kept) + text[at:]


def remove_benchmark_passages(documents: DataFrame, items: DataFrame, text: str = "text", key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents with every hit passage cut out of their text; other columns and rows stay as they are."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, h) for t, h in zip(texts, hits)], dtype=object)

    hits = benchmark_hits(documents, items, text, key, item_text)["hits"]
    return documents.withColumn(text, cut(F.col(text), hits))
