"""Licence statements in documents, by a trained paragraph classifier.

Each paragraph is described by its single words and pairs of neighbouring words. A
logistic regression over these sparse features gives a probability for every licence
family and for "unknown", the class of all other text, calibrated on held-out rows. What it finds is confirmed by
comparing the paragraph with the family's usual notices. A paragraph that states a licence
of no known family is reported as unknown.

Training takes seconds: notices with words left out stand for each family, and a bounded
sample of the corpus stands for unknown. Words and pairs that the sample uses are no
features, so most paragraphs have none at all and are passed over by two patterns.
Scanning uses built-in expressions only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Paragraphs of the corpus that the unknown class is learned from, at most.
SAMPLE_PARAGRAPHS = 3000
LEAST_PROBABILITY = 0.6
LEAST_SHARED = 0.6

#: Usual short notices of each licence family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "AGPL": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "CC0": [
        "Licensed under CC0 1.0.",
        "This work is released under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "EPL": [
        "This program is made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "Proprietary": [
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ],
}
#: Phrases that state a licence, whatever its family.
STATEMENT = (
    r"(?i)\blicen[sc]ed under\b|\bspdx-license-identifier\b|\ball rights reserved\b|\b(?:in|into|to) the public domain\b"
    r"|\b(?:released|distributed|published|available|provided|shared|covered|governed|subject)\b[^.\n]{0,40}\b(?:under|by|to)\b[^.\n]{0,80}\blicen[sc]e\b"
)
#: Statements of licences that have no family here; they belong to unknown.
OTHER_LICENSES = [
    "Licensed under the Artistic License 2.0.", "Released under the zlib License.", "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the European Union Public Licence, version 1.2.", "This work is licensed under the GNU Free Documentation License, version 1.3.",
    "Made available under the Open Database License.", "SPDX-License-Identifier: Zlib", "Released under the Python License, version 2.",
    "Licensed under the Microsoft Public License.", "This program is released under the Academic Free License, version 3.0.",
]
#: Everyday sentences with the same words, made up for training.
EVERYDAY = [
    "He lost his driving license and had to renew it.", "The restaurant has a license to sell beer.", "A public license hearing was held.",
    "She works on free software in her spare time.", "Permission to land was granted.", "The pilot license exam has a version for beginners.",
    "Creative people are common in this town.", "The Apache helicopter landed.", "Copyright law is taught at MIT.", "The source of the river is near.",
]
WORD = "[a-z0-9]+"


def _grams(words: list[str]) -> set[str]:
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def sharpness(logits: np.ndarray, wanted: np.ndarray) -> float:
    """The factor for logits (an inverse temperature) that makes the probabilities of held-out rows fit best."""
    factors = np.geomspace(0.1, 10, 81)
    losses = [-np.log((_softmax(f * logits) * wanted).sum(axis=1) + 1e-12).mean() for f in factors]
    return float(factors[int(np.argmin(losses))])


@dataclass
class Classifier:
    """Families with unknown first, the weight of each feature for each of them, and the words every feature has one of."""

    families: list[str]
    base: list[float]
    weights: dict[str, list[float]]
    telling: list[str]


def sample_lines(lines: DataFrame, most: int) -> list[str]:
    """Different lines in the order of their hashes, however often each is repeated."""
    place = F.xxhash64("line")
    # Only lines with low hashes are made distinct, twice as many as needed, so that few are moved.
    different = lines.agg(F.approx_count_distinct("line")).first()[0]
    end = min((1 << 63) - 1, int(2 * most / max(different, 1) * 2.0**64) - (1 << 63))
    return [r.line for r in lines.where(place <= end).distinct().orderBy(place, "line").limit(most).collect()]


def fit_classifier(documents: DataFrame, text: str = "text", seed: int = 7) -> Classifier:
    """Learn the licence families from their notices and the unknown class from a sample of the corpus."""
    lines = documents.select(F.explode(F.split(text, "\n")).alias("line")).where(~F.lower("line").rlike("licen[sc]e|copyright|permi|spdx|redistrib|rights reserved|public domain|proprietary"))
    other = [_words(line) for line in sample_lines(lines.where(F.length("line") > 0), SAMPLE_PARAGRAPHS)]
    rng = np.random.default_rng(seed)
    families = [UNKNOWN, *NOTICES]
    rows = [(0, words) for words in other + 20 * [_words(e) for e in EVERYDAY + OTHER_LICENSES]]
    for family, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            words = _words(notice)
            for _ in range(60):
                kept = rng.random(len(words)) > rng.uniform(0, 0.25)
                around = other[rng.integers(len(other))][:30] if other and rng.random() < 0.3 else []
                rows.append((family, [*around, *(w for w, k in zip(words, kept) if k)]))
    common = {w for words in other for w in words}
    known = {w for notices in NOTICES.values() for n in notices for w in _words(n)}
    telling = known - common
    usual = {g for words in other for g in _grams(words)}
    features = sorted({g for notices in NOTICES.values() for n in notices for g in _grams(_words(n))} - usual)
    column = {g: i for i, g in enumerate(features)}
    x, y = np.zeros((len(rows), len(features) + 1)), np.eye(len(families))[[r[0] for r in rows]]
    x[:, -1] = 1
    for i, (_, words) in enumerate(rows):
        x[i, [column[g] for g in _grams(words) if g in column]] = 1
    held = np.arange(len(rows)) % 4 == 3
    seen, wanted = x[~held], y[~held]
    w = np.zeros((len(features) + 1, len(families)))
    for _ in range(400):
        w -= 2.0 * (seen.T @ (_softmax(seen @ w) - wanted) / len(seen) + 1e-4 * w)
    w *= sharpness(x[held] @ w, y[held])
    return Classifier(families, w[-1].tolist(), {g: w[i].tolist() for g, i in column.items()}, sorted(telling))



def scan_licenses(documents: DataFrame, model: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each paragraph that states a licence.

    Columns: the document's key; paragraph, its number from 0; family, or unknown for a licence
    of no known family; the family's probability; shared,
    the largest share of a usual notice's words that the paragraph has; and confirmed, whether
    that is enough. NULL and empty texts have no paragraphs. Repeated rows are reported each.
    """
    some = r"(?i)(?<![a-z0-9])(?:" + "|".join(map(re.escape, model.telling)) + r")(?![a-z0-9])"
    # Every statement has one of these; looking for them first is much cheaper.
    mentioned = F.lower(text).contains("licen") | F.lower(text).contains("rights reserved") | F.lower(text).contains("public domain")
    lines = documents.where(F.col(text).rlike(some) | (mentioned & F.col(text).rlike(STATEMENT))).select(F.col(key).alias(key), F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))
    stated = F.col("line").rlike(STATEMENT).alias("stated")
    words = lines.where(F.col("line").rlike(some) | stated).select(key, "paragraph", stated, F.regexp_extract_all(F.lower("line"), F.lit(WORD), F.lit(0)).alias("words"))
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    told = words.withColumn("grams", F.array_distinct(F.concat("words", F.when(F.size("words") > 1, pairs).otherwise(F.array().cast("array<string>")))))
    vectors = F.map_from_arrays(F.array(*map(F.lit, model.weights)), F.array(*[F.array(*map(F.lit, v)) for v in model.weights.values()]))
    found = told.withColumn("vectors", F.array_compact(F.transform("grams", lambda g: F.try_element_at(vectors, g))))
    start = F.array(*map(F.lit, model.base))
    logits = F.aggregate("vectors", start, lambda sums, v: F.zip_with(sums, v, lambda a, b: a + b))
    odds = found.withColumn("odds", F.transform(logits, F.exp))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    best = F.array_max(F.arrays_zip(F.col("odds").alias("odds"), F.array(*map(F.lit, model.families)).alias("family")))
    picked = odds.select(key, "paragraph", "stated", "words", (F.get("odds", F.lit(0)) / total).alias("rest"), best.alias("best"), total.alias("total"))
    sure = (F.col("best.family") != UNKNOWN) & (F.col("best.odds") / F.col("total") >= LEAST_PROBABILITY)
    named = picked.where(sure | F.col("stated")).select(
        key,
        "paragraph",
        "words",
        F.when(sure, F.col("best.family")).otherwise(UNKNOWN).alias("family"),
        F.when(sure, F.col("best.odds") / F.col("total")).otherwise(F.col("rest")).alias("probability"),
    )
    shares = [
        (family, F.size(F.array_intersect("words", F.array(*map(F.lit, sorted(set(_words(n))))))) / len(set(_words(n))))
        for family, notices in NOTICES.items()
        for n in notices
    ]
    shared = F.greatest(F.lit(0.0), *[F.when(F.col("family") == family, share).otherwise(0.0) for family, share in shares])
    confirmed = (F.col("shared") >= LEAST_SHARED).alias("confirmed")
    return named.withColumn("shared", shared).select(key, "paragraph", "family", "probability", "shared", confirmed)
