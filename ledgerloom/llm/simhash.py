"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of all its word shingles. Fingerprints that differ in few bits mean texts that
share most shingles.

Close fingerprints are found without comparing all of them. The 64 bits are cut into
32 segments of two bits, and a fingerprint is mapped to the number of ones in each
segment: a point of a 32-dimensional grid. The Manhattan distance of two points is
never more than the number of differing bits, so points further apart than the
allowed distance need no look at their bits. The grid's dimensions are cut into parts
so that two close points differ by one step at most in some part; a join on the cells
of each part and their direct neighbours therefore finds every link. What it finds is
then verified on the bits themselves.

Equal fingerprints are one row before the join, so a large group of copies costs no
more than one document, and a fingerprint can have at most 43,744 others within three
bits however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import portions
from ledgerloom.operators.components import connected_components
from ledgerloom.session import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``words`` words (all words if there are fewer), repeats included."""
    tokens = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not tokens:
        return []
    line = b" ".join(tokens)
    if len(tokens) <= words:
        return [xxhash.xxh64_intdigest(line, HASH_SEED)]
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist())]


def majority_bits(hashes: list[int]) -> int:
    """The number whose bits are set in more than half of the hashes, as a signed 64-bit integer."""
    if not hashes:
        return 0
    rows = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(rows), 65536):
        ones += np.unpackbits(rows[start : start + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(rows)).tobytes(), "big", signed=True)


def simhash(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a bigint; NULL and texts without words give 0."""

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in portions(batches):
            yield pa.array([majority_bits(shingle_hashes(t, words)) if t else 0 for t in texts], pa.int64())

    return prints(text)


def _segment_counts(bits: Column) -> Column:
    """Ones in each two-bit segment, packed into two bits each."""
    shifted = F.shiftrightunsigned(bits, 1)
    one = bits.bitwiseXOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    two = bits.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return one.bitwiseOR(F.shiftleft(two, 1))


def _manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two packed points: a field's XOR is 01 or 11 for one step, 10 for two."""
    apart = a.bitwiseXOR(b)
    odd = apart.bitwiseAND(F.lit(LOW_BITS))
    two = F.shiftrightunsigned(apart, 1).bitwiseAND(F.bitwise_not(apart)).bitwiseAND(F.lit(LOW_BITS))
    return F.bit_count(odd) + 2 * F.bit_count(two)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _parts(max_distance: int) -> list[range]:
    """Segment ranges such that points within the distance are within one step in some range."""
    count = max_distance // 2 + 1
    edges = [round(i * SEGMENTS / count) for i in range(count + 1)]
    return [range(a, b) for a, b in zip(edges, edges[1:])]


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (src, dst) between distinct fingerprints that differ in at most ``max_distance`` bits.

    ``prints`` has one bigint column ``fingerprint`` without repeats. Every linked pair
    appears, once or more.
    """
    point = prints.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("point"))
    standing, visits = [], []
    for number, part in enumerate(_parts(max_distance)):
        mask = _signed(sum(3 << (2 * s) for s in part))
        cell = F.col("point").bitwiseAND(F.lit(mask))
        standing.append(F.struct(F.lit(number).alias("part"), cell.alias("cell")))
        # Two cells one step apart have odd and even totals: the odd ones do the visiting.
        odd = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(mask))) % 2 == 1
        visits.append(F.struct(F.lit(number).alias("part"), cell.alias("cell"), F.lit(True).alias("home")))
        for s in part:
            field = F.shiftrightunsigned(F.col("point"), 2 * s).bitwiseAND(F.lit(3))
            for step, from_counts in ((1, (0, 1)), (3, (1, 2))):
                visit = F.struct(
                    F.lit(number).alias("part"),
                    cell.bitwiseXOR(F.lit(_signed(step << (2 * s)))).alias("cell"),
                    F.lit(False).alias("home"),
                )
                visits.append(F.when(odd & field.isin(*from_counts), visit))
    here = point.select(F.col("fingerprint").alias("dst"), F.col("point").alias("dst_point"), F.explode(F.array(*standing)).alias("at"))
    here = here.select("dst", "dst_point", "at.part", "at.cell")
    there = point.select(F.col("fingerprint").alias("src"), F.col("point").alias("src_point"), F.explode(F.array(*visits)).alias("at"))
    there = there.where("at is not null").select("src", "src_point", "at.part", "at.cell", "at.home")
    near = (
        (~F.col("home") | (F.col("src") < F.col("dst")))
        & (_manhattan(F.col("src_point"), F.col("dst_point")) <= max_distance)
        & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance)
    )
    return there.join(here, ["part", "cell"]).where(near).select("src", "dst")


def _grouped(prints: DataFrame, max_distance: int) -> DataFrame:
    """Every distinct fingerprint of a stored table with the smallest one it reaches over links."""
    distinct = prints.select("fingerprint").distinct()
    reached = connected_components(close_fingerprints(distinct, max_distance))
    return distinct.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its key, fingerprint (16 hex digits) and component_id.

    component_id is the smallest key reachable over links, the document's own included.
    NULL and empty texts have fingerprint zero and link like any other. Repeated rows
    stay repeated. A NULL key never becomes a component_id unless its whole group has none.
    """
    prints = stored(documents.select(F.col(key).alias("key"), simhash(F.col(text), words).alias("fingerprint")), "simhash")
    groups = _grouped(prints, max_distance)
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first")).join(groups, "fingerprint")
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest key stays.

    All columns are kept. Of repeated rows one stays; a row with a NULL key stays only if
    its group has no other.
    """
    # The document's own columns stay apart, whatever their names are.
    whole, print_ = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), simhash(F.col(text), words)
    rows = stored(documents.select(whole, F.monotonically_increasing_id().alias("row"), print_.alias("fingerprint")), "simhash")
    order = F.struct(F.col("key").isNull().alias("missing"), "key", "row")
    prints = rows.select("row", F.col("document")[key].alias("key"), "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min(order).alias("first")).join(_grouped(prints, max_distance), "fingerprint")
    kept = first.groupBy("component").agg(F.min("first")["row"].alias("row"))
    return rows.join(kept.select("row"), "row", "left_semi").select("document.*")
