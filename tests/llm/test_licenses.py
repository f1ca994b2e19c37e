"""Licence families of paragraphs the classifier has not seen; all texts are made up for the test."""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.licenses import fit_classifier, sample_lines, scan_licenses, sharpness

STATED = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Our code is, of course, released under the MIT license!": "MIT",
    "RELEASED!! UNDER!! THE!! MIT!! LICENSE.": "MIT",
    "This text is licensed under the GNU General Public License version 2 or later": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC BY-NC",
    "Photos: licensed under CC BY-SA 4.0": "CC BY-SA",
    "Redistribution and use in source and binary forms are permitted provided that the conditions are met": "BSD",
    "All rights reserved.": "Proprietary",
    "Copyright 2020 The Example Company. All rights reserved.": "Proprietary",
    "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL",
    "This server is licensed under the GNU Affero General Public License": "AGPL",
    "Released under the ISC license": "ISC",
    "The data are licensed under CC0 1.0": "CC0",
    "Available under the Eclipse Public License 2.0": "EPL",
    "Licensed under the Example Garden License.": "unknown",
    "The photos are shared under the licence of the town museum": "unknown",
}
OTHER = ["The dog chased a ball.", "His driving license was renewed in May.", "A common source of error", "", "public hearing", "the the the"]


def test_families_and_odd_rows(spark):
    lines = [*STATED, *OTHER]
    plain = [(100 + i, f"the river number {i} is in the north of a town and it was cold", None) for i in range(50)]
    rows = [(1, "\n".join(lines), "x"), (2, None, None), (3, "", None), (None, lines[0], "y"), (None, lines[0], "y"), *plain]
    frame = spark.createDataFrame(rows, "doc_id long, text string, words string")
    model = fit_classifier(frame)
    found = scan_licenses(frame, model).collect()
    assert {lines[r.paragraph]: r.family for r in found if r.doc_id == 1} == STATED
    assert all(r.confirmed for r in found if r.doc_id == 1 and r.paragraph == 0)
    assert [(r.family, r.paragraph) for r in found if r.doc_id is None] == [("Apache", 0)] * 2
    assert {r.doc_id for r in found} == {1, None}
    assert scan_licenses(frame.limit(0), fit_classifier(frame.limit(0))).count() == 0


def test_probabilities_are_calibrated():
    # Nine of ten rows are right, so certainty of nine tenths fits best: odds of 9 to 1.
    logits, wanted = np.tile([[6.0, 0.0]], (10, 1)), np.eye(2)[[0] * 9 + [1]]
    assert abs(6.0 * sharpness(logits, wanted) - np.log(9)) < 0.1


def test_repeated_lines_do_not_use_up_the_sample(spark):
    lines = [f"line {i}" for i in range(40) for _ in range(1 if i % 2 else 200)]
    found = sample_lines(spark.createDataFrame([(line,) for line in lines], "line string"), 30)
    assert len(found) == len(set(found)) == 30
