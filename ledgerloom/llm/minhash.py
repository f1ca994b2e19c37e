"""MinHash fingerprints of documents, and near-duplicate pairs found with them.

A text is the set of its runs of five words. Each of 125 universal hash functions keeps
the smallest value it gives to any of them; two texts agree in a place as often as their
sets overlap. A fingerprint stores one byte of each smallest value, which is enough to
measure the overlap once chance agreement (one in 256) is taken off.

Fingerprints are compared in bands of five places: texts that share four fifths of their
runs agree in some band almost always. Pairs that do are verified on the sets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import stored

SHINGLE_WORDS = 5
BANDS, BAND_PLACES = 25, 5
PLACES = BANDS * BAND_PLACES
LEAST_JACCARD = 0.8

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 1 << 63, size=(PLACES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, size=(PLACES, 1), dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """32-bit hashes of every run of five words (all words, if there are fewer), in text order."""
    words = text.lower().encode("utf-8", "replace").split() if text else []
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.zeros(runs, dtype=np.uint64)
    for offset in range(min(SHINGLE_WORDS, len(words))):
        mixed = (mixed ^ hashes[offset : offset + runs]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed >> np.uint64(32)


def signature(text: str | None) -> np.ndarray:
    """One byte for each hash function; zeros for texts without words."""
    values = shingles(text)
    if not len(values):
        return np.zeros(PLACES, dtype=np.uint8)
    least = np.full(PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(values), 1024):
        np.minimum(least, (_FACTORS * values[start : start + 1024] + _OFFSETS).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the texts behind two signatures, from 0 to 1."""
    return max(0.0, (float(np.mean(a == b)) - 1 / 256) / (1 - 1 / 256))


def fingerprint(text: Column | str) -> Column:
    """The signature of a text column as a hexadecimal string; NULL and empty texts give zeros."""

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(t).tobytes().hex() for t in texts], dtype=object)

    return prints(text)


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


COMPARED = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _followers(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, text, guest) laid out so that each partition is a range of keys, followed by the next range's first row."""
    count = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / count) for i in range(1, count)]) if count > 1 else F.array(F.lit(0.0))
    cuts = sorted(set(documents.agg(F.percentile_approx(key, shares, F.lit(10 * count))).first()[0] or []))
    bounds = F.array(*map(F.lit, cuts)).cast(f"array<{documents.schema[key].dataType.simpleString()}>")
    part = F.size(F.filter(bounds, lambda cut: cut <= F.col(key)))
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.greatest(part, F.lit(0)).alias("part"))
    # One row for each partition: the smallest key in it goes to the partition before, and the smallest of all to the last.
    firsts = rows.where("key is not null").groupBy("part").agg(F.min("key").alias("first")).orderBy("part").collect()
    visits = [(here["first"], before["part"]) for before, here in zip(firsts[-1:] + firsts, firsts)]
    to = F.filter(F.array(*[F.struct(F.lit(k).alias("key"), F.lit(p).alias("part")) for k, p in visits]), lambda v: v["key"] == F.col("key"))
    home = F.struct(F.col("part"), F.lit(False).alias("guest"))
    away = F.when(F.size(to) > 0, F.struct(F.get(to, F.lit(0))["part"].alias("part"), F.lit(True).alias("guest"))) if visits else F.lit(None)
    if firsts:
        rows = rows.withColumn("part", F.when(F.col("key").isNull(), F.lit(firsts[0]["part"])).otherwise(F.col("part")))
    placed = rows.select("key", "text", F.explode(F.array_compact(F.array(home, away))).alias("at")).select("key", "text", "at.part", "at.guest")
    laid_out = placed.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("part", "guest", "key", "text")
    # As text, keys keep all their digits on the way through pandas.
    return laid_out.select(F.col("key").cast("string").alias("key"), "text", "guest")


def compare_with_next(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and compare it with an edited copy and with the next document.

    Documents are ordered by key, then text; the first follows the last. The edited copy has
    its last half replaced by the beginning of the next document. NULL texts count as empty.
    Rows without a key come before all others; if no row has one, the last follows itself.
    """
    columns = [key, *[c.split()[0] for c in COMPARED.split(", ")]]

    def row(own: tuple, following: str, print_: np.ndarray) -> tuple:
        last, before, old = own
        copy = edited(before, following)
        new = signature(copy)
        sha = hashlib.sha256(copy.encode("utf-8", "replace")).hexdigest()
        return last, len(before), sha, old.tobytes().hex(), new.tobytes().hex(), likeness(old, new), likeness(old, print_)

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None  # a document whose follower has not come yet
        for batch in batches:
            out = []
            for own, words, guest in zip(batch["key"], batch["text"], batch["guest"]):
                if guest and waiting is None:
                    continue
                here = signature(words)
                if waiting is not None:
                    out.append(row(waiting, words, here))
                waiting = None if guest else (own, words, here)
            yield pd.DataFrame(out, columns=columns)
        if waiting is not None:
            yield pd.DataFrame([row(waiting, *waiting[1:])], columns=columns)

    compared = _followers(documents, key, text).mapInPandas(compare, f"`{key}` string, {COMPARED}")
    return compared.withColumn(key, F.col(key).cast(documents.schema[key].dataType))


def near_duplicate_pairs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs (first, second, jaccard) of different texts that share at least four fifths of their runs of words.

    Equal texts are one document, named by their smallest key, so copies make no pairs.
    Texts without words and rows without a key pair with nothing.
    """

    @F.pandas_udf("array<long>")
    def runs(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(t)).astype(np.int64) for t in texts])

    texts = documents.where(F.col(key).isNotNull()).groupBy(F.col(text).alias("text")).agg(F.min(key).alias("key"))
    sets = stored(texts.select("key", runs("text").alias("runs"), fingerprint("text").alias("print")).where(F.size("runs") > 0), "minhash")
    width = 2 * BAND_PLACES
    bands = F.array(*[F.substring("print", 1 + b * width, width) for b in range(BANDS)])
    places = sets.select("key", F.posexplode(bands).alias("band", "value"))
    found = (
        places.withColumnRenamed("key", "first")
        .join(places.withColumnRenamed("key", "second"), ["band", "value"])
        .where("first < second")
        .select("first", "second")
        .distinct()
    )
    shared = F.size(F.array_intersect("a.runs", "b.runs"))
    jaccard = shared / (F.size("a.runs") + F.size("b.runs") - shared)
    verified = found.join(sets.alias("a"), F.col("first") == F.col("a.key")).join(sets.alias("b"), F.col("second") == F.col("b.key"))
    return verified.select("first", "second", jaccard.alias("jaccard")).where(F.col("jaccard") >= LEAST_JACCARD)
