"""How the tokens of two tokenizers lie over the same text.

A byte-level tokenizer and a SentencePiece model both cut a text into runs of bytes. The
places where tokens of both end cut it into groups: the smallest pieces that either side
can express in whole tokens. They are found by galloping: the shorter list of ends drives,
and each of its values is looked for in the longer list with steps that double from a
place already found, then by halving. The ranks of a token's two edges among the ends of
the other side tell which tokens it overlaps.

Over a corpus, each pair of overlapping tokens has a count: the documents that hold it.
It tells how usual a link is, so a vocabulary can be mapped onto another.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.batches import portions
from ledgerloom.session import stored

#: How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space that is too long for the fast encoder's pattern.
LONG_WHITE_SPACE = re.compile(r"\s{5000}")
#: Bytes of text that are aligned at once; a longer text is aligned alone.
AT_ONCE = 200_000
#: Each of these many ends starts galloping from the same place.
STRIDE = 8
#: Pairs of tokens that are sent to every executor; a larger table of them is joined by shuffling.
MOST_SENT_PAIRS = 1_000_000

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
EMPTY = (0, 0, 0, 0, "", [], [])


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, as character -> byte.

    Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def first_at_least(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short`` the first index in ``long`` with that value or more, by galloping.

    Both lists rise, and the last value of ``long`` is at least that of ``short``.
    """
    # Every STRIDE-th value is searched in full; those after it start where it was found.
    low = np.repeat(np.searchsorted(long, short[::STRIDE]), STRIDE)[: len(short)]
    high = low.copy()
    active = np.flatnonzero(long[high] < short)
    step = 1
    while len(active):
        low[active] = high[active] + 1
        high[active] = np.minimum(high[active] + step, len(long) - 1)
        active = active[long[high[active]] < short[active]]
        step *= 2
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = long[middle] < short[active]
        low[active[below]] = middle[below] + 1
        high[active[~below]] = middle[~below]
        active = active[low[active] < high[active]]
    return high


class Aligner:
    """Both tokenizers, with what is needed to write their ids as text."""

    def __init__(self, byte_model: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_model)
        self.a.encode_special_tokens = True
        byte_of = byte_characters()
        vocabulary = json.loads(byte_model)["model"]["vocab"]
        added = {t["content"] for t in json.loads(byte_model)["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        # The same vocabulary in a faster encoder, which takes an id for the order of its merge.
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        size_a, size_b = max(vocabulary.values()) + 1, self.b.get_piece_size()
        self.a_bytes, self.b_bytes = np.zeros(size_a, np.int64), np.zeros(size_b, np.int64)
        for token, i in ranks.items():
            self.a_bytes[i] = len(token)
        for i in range(size_b):
            # The word marker stands for a space.
            self.b_bytes[i] = 1 if self.b.is_byte(i) else len(self.b.id_to_piece(i).replace("▁", " ").encode())
        # Ids as text with what follows them: another of the group, the group's other side, the next group.
        self.written = [f"{i}{after}" for size, marks in ((size_a, ",|"), (size_b, ",;")) for after in marks for i in range(size)]
        self.starts = 0, size_a, 2 * size_a, 2 * size_a + size_b

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text on both sides, or None if one of them does not give back all its bytes."""
        line = " " + text
        if LONG_WHITE_SPACE.search(line):
            a = np.array(self.a.encode(line, add_special_tokens=False).ids, dtype=np.int64)
        else:
            a = self.fast.encode_to_numpy(line, disallowed_special=()).astype(np.int64)
        b = np.array(self.b.encode(text), dtype=np.int64)
        # The piece model keeps text as it is but for U+2581, which becomes a space and so two bytes shorter.
        size = len(line.encode())
        return (a, b) if self.a_bytes[a].sum() == size == self.b_bytes[b].sum() else None

    def align(self, texts: list[str | None]) -> list[tuple]:
        """The fields of ALIGNED for each text; all are laid end to end and aligned at once."""
        found = [self.encode(t) if t else None for t in texts]
        held = [f for f in found if f]
        if not held:
            return [EMPTY] * len(texts)
        a, b = np.concatenate([f[0] for f in held]), np.concatenate([f[1] for f in held])
        a_ends, b_ends = self.a_bytes[a].cumsum(), self.b_bytes[b].cumsum()
        swap = len(b) < len(a)
        short, long = (b_ends, a_ends) if swap else (a_ends, b_ends)
        last = first_at_least(short, long)
        common = long[last] == short
        # A token overlaps those from the one holding its first byte to the one holding its last.
        first = np.concatenate(([0], (last + common)[:-1]))
        width = last - first + 1
        by_short = np.repeat(np.arange(len(short)), width)
        by_long = np.arange(len(by_short)) - np.repeat(width.cumsum() - width, width) + np.repeat(first, width)
        links = (a[by_long] << 32) | b[by_short] if swap else (a[by_short] << 32) | b[by_long]
        # Numbers of tokens up to each common end: they slice both sides into groups.
        cuts = np.flatnonzero(common) + 1, last[common] + 1
        a_cuts, b_cuts = cuts[::-1] if swap else cuts
        groups = self._write(a, b, a_cuts, b_cuts)
        # Where each text ends, in tokens, links and groups.
        a_stops, b_stops = (np.cumsum([len(f[side]) for f in held]) for side in (0, 1))
        link_stops = width.cumsum()[(b_stops if swap else a_stops) - 1]
        group_stops = np.searchsorted(a_cuts, a_stops) + 1
        out, at = [], (0, 0, 0, 0)
        stops = iter(zip(a_stops.tolist(), b_stops.tolist(), group_stops.tolist(), link_stops.tolist()))
        for f in found:
            if f is None:
                out.append(EMPTY)
                continue
            to = next(stops)
            pairs, times = np.unique(links[at[3] : to[3]], return_counts=True)
            text = "".join([self.written[i] for i in groups[at[0] + at[1] : to[0] + to[1]]])[:-1]
            out.append((*[y - x for x, y in zip(at, to)], text, pairs, times.astype(np.int32)))
            at = to
        return out

    def _write(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> list[int]:
        """All ids, group by group, as places in ``written``."""
        a_group = np.repeat(np.arange(len(a_cuts)), np.diff(a_cuts, prepend=0))
        b_group = np.repeat(np.arange(len(b_cuts)), np.diff(b_cuts, prepend=0))
        a_code, b_code = a + self.starts[0], b + self.starts[2]
        a_code[a_cuts - 1] = a[a_cuts - 1] + self.starts[1]
        b_code[b_cuts - 1] = b[b_cuts - 1] + self.starts[3]
        out = np.empty(len(a) + len(b), dtype=np.int64)
        out[np.arange(len(a)) + np.concatenate(([0], b_cuts))[a_group]] = a_code
        out[np.arange(len(b)) + a_cuts[b_group]] = b_code
        return out.tolist()


def token_groups(documents: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> Column:
    """A struct column with the fields of ALIGNED: how the tokens of both sides lie over each text.

    ``groups`` is ``a1,a2|b1;a3|b2,b3``: the ids of either side, group by group. ``pairs`` holds
    each linked pair of ids once (the byte-level id in the upper 32 bits), ``times`` how often it
    occurs. A space is put before every text. NULL and empty texts have no tokens, and neither
    have texts that one side does not give back byte by byte, such as those with U+2581.
    """
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        sent = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    @F.arrow_udf(ALIGNED)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(*sent.value)
        kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
        names, types = zip(*[(name, kinds[kind]) for name, kind in map(str.split, ALIGNED.split(", "))])
        for texts in portions(batches, AT_ONCE):
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*aligner.align(texts)), types)], names)

    return align(F.col(text))


def pair_counts(rows: DataFrame, most_sent: int = MOST_SENT_PAIRS) -> DataFrame:
    """Of each linked pair: the rows that hold it, and whether no other pair of its first id has more.

    ``rows`` has a column ``pairs`` without repeats in a row.
    """
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    # A first id has as many pairs as the other vocabulary has entries, at most.
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = stored(counts.select("pair", "n", (F.col("n") == highest).alias("best")), "pair-counts")
    return F.broadcast(counts) if counts.count() <= most_sent else counts


def link_scores(documents: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text", most_sent: int = MOST_SENT_PAIRS) -> DataFrame:
    """One row per document: its key, the counts of token_groups, a digest of its groups, and how usual its links are.

    ``n_best`` counts the links whose pair has the highest count of its first id, ties included;
    ``count_sum`` adds up the counts of all links. Repeated rows stay repeated and count each.
    Documents without tokens have zeros and an empty digest.
    """
    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    found = documents.select(F.col(key).alias("key"), token_groups(documents, byte_file, piece_file, text).alias("found"))
    digest = F.when(F.col("found.groups") == "", F.lit("")).otherwise(F.sha2("found.groups", 256)).alias("groups_sha256")
    fields = ["key", *[f"found.{c}" for c in [*sizes, "pairs", "times"]]]
    rows = stored(found.select(F.monotonically_increasing_id().alias("row"), *fields, digest), "token-links")
    links = rows.select("row", "key", *sizes, "groups_sha256", F.explode_outer(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("*", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    # A row's links lie side by side, so nearly all is added up before rows are shuffled.
    scored = links.join(pair_counts(rows, most_sent), "pair", "left").groupBy("row", "key", *sizes, "groups_sha256")
    totals = scored.agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).cast("long").alias("n_best"),
        F.coalesce(F.sum(F.col("times") * F.col("n")), F.lit(0)).cast("long").alias("count_sum"),
    )
    return totals.select(F.col("key").alias(key), *sizes, "n_best", "count_sum", "groups_sha256")
