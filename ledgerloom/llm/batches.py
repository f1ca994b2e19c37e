"""Hands texts to Python code in portions that need little memory, however long the batches are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in a portion; a longer text is a portion of its own.
AT_ONCE = 1_000_000


def portions(batches: Iterable[pa.Array], at_once: int | None = None) -> Iterator[list[str | None]]:
    """The texts of all batches in order, in lists of about ``at_once`` bytes that never reach over a batch."""
    for texts in batches:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(sizes, dtype=np.int64) // (at_once or AT_ONCE)
        edges = [0, *(np.flatnonzero(number[1:] != number[:-1]) + 1).tolist(), len(texts)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield texts.slice(start, end - start).to_pylist()
