"""Removes passages that occur more than once anywhere in a corpus, byte by byte.

A byte goes if a run of 200 bytes that covers it also starts somewhere else, in the same
document or another. Runs are judged on the texts as they came.

To compare all runs without sorting all suffixes in one place, each run is named after one
of its grams: the one with the smallest hash. Equal runs have equal names, so runs need to
be compared only with those of the same name, and names that occur once are left out.
Neighbouring runs with the same gram form one strip of text, laid so that its gram stands in
a fixed column.

The strips of a task are then sorted as a collection, column by column from the right: each
round puts one symbol in front of every strip, and brings the strips' order (that of a
Burrows-Wheeler transform of the columns read so far) and the length of what neighbours have
in common up to date. A run is repeated if its strip and a neighbour share 200 symbols from its
first column on. A round reads each list once from front to end, and what it needs later
travels through Spark's shuffle files.

Equal texts are one text with a number of copies, and equal strips are one strip, before
anything is compared. If very many texts have a name, its runs are told apart by a digest
of the whole run instead, so no group has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 200
GRAM = 64
#: Bytes of a text that are looked at together; places in them fit into as many bits.
PLACE_BITS = 18
#: Strips that are sorted together, at least, and texts with one name that are compared in one task, at most.
TOGETHER = 10_000
MOST_STRIPS = 50_000

_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_ID = ["id1", "id2"]


def _words(raw: bytes) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    words = np.empty(len(raw) - 7, dtype=np.uint64)
    for r in range(8):
        part = np.frombuffer(raw, dtype="<u8", count=(len(raw) - r) // 8, offset=r)
        words[r::8] = part
    return words


def gram_hashes(raw: bytes) -> np.ndarray:
    """A hash of the gram from each place on, taken from eight bytes at its start, middle and end."""
    words = _words(raw)
    count = len(raw) - GRAM + 1
    mixed = words[:count] * _FACTORS[0]
    for at, factor in ((GRAM // 2 - 4, _FACTORS[1]), (GRAM - 8, _FACTORS[2])):
        mixed ^= mixed >> np.uint64(31)
        mixed = (mixed + words[at : at + count]) * factor
    mixed ^= mixed >> np.uint64(32)
    return mixed * _FACTORS[3]


def strips(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(names, first, last, grams): for each strip its name, where its first and last run start, and where its gram is."""
    parts = []
    for start in range(0, len(raw) - RUN + 1, (1 << PLACE_BITS) - RUN):
        piece = raw[start : start + (1 << PLACE_BITS) - 1]
        if len(piece) < RUN:
            break
        hashes = gram_hashes(piece)
        # The place in the lower bits makes the leftmost of equal grams the smallest.
        keys = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        least, size, width = keys, 1, RUN - GRAM + 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[: len(keys) - width + 1], least[width - size :])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.append(first[1:], len(least)) - 1
        grams = (least[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        parts.append((hashes[grams].astype(np.int64), first + start, last + start, grams + start))
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    return tuple(np.concatenate(column) for column in zip(*parts))


def repeated_runs(texts: list[bytes], shifts: np.ndarray, names: np.ndarray, copies: np.ndarray) -> list[np.ndarray]:
    """For each strip the pieces covered by repeated runs, as start, end, start, end ... within the strip.

    Strips come sorted by name; ``shifts`` tells where the gram of each is.
    """
    count = len(texts)
    ahead = int(shifts.max())
    width = ahead + max(len(t) - s for t, s in zip(texts, shifts.tolist()))
    # Symbols are 1 to 256; 0 means that the strip has none in this column.
    columns = np.zeros((count, width), dtype=np.uint16)
    for row, (text, shift) in enumerate(zip(texts, shifts.tolist())):
        columns[row, ahead - shift : ahead - shift + len(text)] = np.frombuffer(text, dtype=np.uint8)
        columns[row, ahead - shift : ahead - shift + len(text)] += 1
    columns = np.ascontiguousarray(columns.T)
    group = np.concatenate(([0], np.cumsum(names[1:] != names[:-1])))
    repeated = np.zeros((width, count), dtype=bool)
    order, common = np.arange(count), np.zeros(count + 1, dtype=np.int64)
    for at in range(width - 1, -1, -1):
        symbols = columns[at][order]
        moved = np.argsort(group[order] * 257 + symbols, kind="stable")
        order, symbols = order[moved], symbols[moved]
        # What two strips have in common is the least of what lay between them, and the new symbol.
        between = np.minimum.reduceat(common, moved + 1)
        same = (symbols[1:] == symbols[:-1]) & (symbols[1:] > 0) & (group[order[1:]] == group[order[:-1]])
        common = np.zeros(count + 1, dtype=np.int64)
        common[1:count] = np.where(same, between[:-1] + 1, 0)
        repeated[at, order] = (common[:-1] >= RUN) | (common[1:] >= RUN)
    found = []
    for row, (text, shift) in enumerate(zip(texts, shifts.tolist())):
        runs = len(text) - RUN + 1
        hit = repeated[ahead - shift : ahead - shift + runs, row] if copies[row] == 1 else np.ones(runs, dtype=bool)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
        edges[1::2] += RUN - 1
        found.append(edges)
    return found


def _text_id(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("id1"), F.xxhash64(text, F.lit(RUN)).alias("id2")]


def _named(texts: DataFrame) -> DataFrame:
    """(name, id, n): how often each text has a strip of each name, its copies included."""

    def name(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(strips(raw)[0], return_counts=True) for raw in batch["raw"]]
            own = np.repeat(np.arange(len(batch)), [len(names) for names, _ in found])
            times = np.concatenate([times for _, times in found]) * batch["copies"].to_numpy()[own]
            ids = {c: batch[c].to_numpy()[own] for c in _ID}
            yield pd.DataFrame({"name": np.concatenate([names for names, _ in found]), **ids, "n": times})

    return texts.mapInPandas(name, "name long, id1 long, id2 long, n long")


def _run_name(run: str) -> int:
    """A run that stands alone is named after its digest."""
    return int(run[:15], 16)


def _cut(texts: DataFrame, with_text: bool) -> DataFrame:
    """The strips of ``texts`` whose names are in its columns ``names`` and ``crowded``: with their text, or their places in it.

    Strips with a crowded name are cut into single runs, known by their digest and without text.
    """
    own = "text binary, shift int, copies long" if with_text else "id1 long, id2 long, places array<int>"
    fields = f"strip string, name long, {own}"
    columns = [f.split()[0] for f in fields.split(", ")]

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for id1, id2, raw, copies, wanted, crowded in zip(*[batch[c] for c in (*_ID, "raw", "copies", "names", "crowded")]):
                found = strips(raw)
                places: dict[tuple, list[int]] = {}
                for name, a, b, g in zip(*[x[np.isin(found[0], wanted)].tolist() for x in found]):
                    text, shift = raw[a : b + RUN], g - a
                    places.setdefault((xxhash.xxh3_128_hexdigest(text, seed=shift), name, text, shift), []).append(a)
                for _, a, b, _ in zip(*[x[np.isin(found[0], crowded)].tolist() for x in found]):
                    for at in range(a, b + 1):
                        run = xxhash.xxh3_128_hexdigest(raw[at : at + RUN], seed=RUN)
                        places.setdefault((run, _run_name(run), b"", 0), []).append(at)
                for (strip, name, text, shift), at in places.items():
                    out.append((strip, name, text, shift, copies * len(at)) if with_text else (strip, name, id1, id2, at))
            yield pd.DataFrame(out, columns=columns)

    return texts.mapInPandas(cut, fields)


def _compared(held: DataFrame) -> DataFrame:
    """(strip, pieces) of the strips with repeated runs; ``held`` has each strip once."""

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def settle(rows: pd.DataFrame) -> pd.DataFrame:
            alone = rows["text"].str.len() == 0
            runs = rows.loc[alone & (rows["copies"] > 1), ["strip"]]
            runs["pieces"] = [[0, RUN]] * len(runs)
            rows = rows[~alone]
            if not len(rows):
                return runs
            pieces = repeated_runs(rows["text"].tolist(), rows["shift"].to_numpy(), rows["name"].to_numpy(), rows["copies"].to_numpy())
            found = pd.DataFrame({"strip": rows["strip"], "pieces": pieces})[[len(p) > 0 for p in pieces]]
            return pd.concat([found, runs]) if len(runs) else found

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            while len(batch):
                # All strips of a name are settled together: cut where a name ends.
                names = batch["name"].to_numpy()
                ends = np.flatnonzero(names[1:] != names[:-1]) + 1
                missing = TOGETHER - sum(map(len, waiting))
                if waiting and waiting[-1]["name"].iloc[-1] != names[0]:
                    ends = np.append(0, ends)
                later = ends[ends >= missing]
                if not len(later):
                    waiting.append(batch)
                    break
                waiting.append(batch.iloc[: later[0]])
                yield settle(pd.concat(waiting))
                waiting, batch = [], batch.iloc[later[0] :]
        if waiting:
            yield settle(pd.concat(waiting))

    return held.repartition("name").sortWithinPartitions("name").mapInPandas(compare, "strip string, pieces array<int>")


def kept_bytes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """The bytes outside all pieces, and the number of bytes and of unbroken stretches removed."""
    edge = np.zeros(len(raw) + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    gone = edge.cumsum()[:-1] > 0
    stretches = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes(), int(gone.sum()), stretches


def _settled(texts: DataFrame, most_strips: int) -> DataFrame:
    """The different texts with what is left of them."""
    named = _named(texts)
    often = named.groupBy("name").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts")).where("n > 1")
    crowd = F.col("texts") > most_strips
    wanted = named.select("name", *_ID).join(often, "name").groupBy(*_ID).agg(
        F.collect_list(F.when(~crowd, F.col("name"))).alias("names"), F.collect_list(F.when(crowd, F.col("name"))).alias("crowded")
    )
    chosen = texts.join(wanted, _ID)
    held = _cut(chosen, True).groupBy("strip", "name").agg(
        F.first("text").alias("text"), F.first("shift").alias("shift"), F.sum("copies").alias("copies")
    )
    found = _compared(held)
    pieces = _cut(chosen, False).join(found, "strip").groupBy(*_ID).agg(F.collect_list(F.struct("places", "pieces")).alias("found"))
    return _without(texts.join(pieces, _ID, "left"))


def remove_repeats(
    documents: DataFrame, key: str = "doc_id", text: str = "text", digest: bool = False, most_strips: int = MOST_STRIPS
) -> DataFrame:
    """One row per document: its key, n_bytes, n_removed, n_spans, copies of its text, and kept: the bytes that are left.

    With ``digest``, kept_sha256 takes the place of kept, and texts are shuffled once less. A
    character can lose some of its bytes, so ``kept`` need not be valid UTF-8. NULL texts count as
    empty; repeated rows are copies of each other like any equal texts.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = documents.select(F.col(key).alias("key"), raw.alias("raw")).select("key", "raw", *_text_id(F.col("raw")))
    # Every step starts from this table, whose shuffle files Spark uses again.
    texts = rows.groupBy(*_ID).agg(F.first("raw").alias("raw"), F.count(F.lit(1)).alias("copies"))
    left = F.sha2("kept", 256).alias("kept_sha256") if digest else F.col("kept")
    settled = _settled(texts, most_strips).select(*_ID, "n_bytes", "n_removed", "n_spans", "copies", left)
    return rows.select("key", *_ID).join(settled, _ID).drop(*_ID).withColumnRenamed("key", key)


def _without(texts: DataFrame) -> DataFrame:
    """The texts without the pieces found in them."""

    def remove(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for id1, id2, raw, copies, found in zip(*[batch[c] for c in (*_ID, "raw", "copies", "found")]):
                kept, removed, stretches = raw, 0, 0
                if found is not None and len(found):
                    spans = [np.add.outer(f["places"], f["pieces"]).reshape(-1, 2) for f in found]
                    starts, ends = np.concatenate(spans).T
                    kept, removed, stretches = kept_bytes(raw, starts, ends)
                out.append((id1, id2, len(raw), removed, stretches, kept, copies))
            yield pd.DataFrame(out, columns=[*_ID, "n_bytes", "n_removed", "n_spans", "kept", "copies"])

    return texts.mapInPandas(remove, "id1 long, id2 long, n_bytes long, n_removed long, n_spans long, kept binary, copies long")
