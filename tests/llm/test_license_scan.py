"""Licence notices are found in wordings that the classifier never saw, and nothing else is."""

from __future__ import annotations

from collections import defaultdict

import pytest

from razao.llm.license_scan import scan_licenses

# Made up for the test, by family; None is not a notice of a known licence.
LINES = {
    "apache": ["Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0",
               "Licensed under the Apache License, Version 2.0 (the \"License\");", "This project uses the Apache-2.0 license.",
               "you may not use this file except in compliance with the License."],
    "mit": ["MIT License", "License: MIT", "The MIT License (MIT)", "Our library is MIT licensed.",
            "// SPDX-License-Identifier: MIT", "This module is published under the MIT licence."],
    "bsd": ["BSD 3-Clause License", "SPDX-License-Identifier: BSD-2-Clause", "Use it under the BSD license.",
            "Redistributions of source code must retain the above copyright notice, this list of conditions"],
    "gpl": ["Released under the terms of the GPL.", "License: GPLv3", "SPDX-License-Identifier: GPL-2.0-only",
            "it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl": ["This library is covered by the GNU Lesser General Public License, v2.1.", "License: LGPL-3.0"],
    "agpl": ["The server is available under the AGPLv3.", "GNU Affero General Public License v3.0"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "License: MPL-2.0"],
    "cc-by": ["Text available under CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "cc-by-sa": ["Photos are licensed under CC BY-SA 3.0.", "Creative Commons Attribution-ShareAlike 4.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["Released under CC0 1.0", "This text is released into the public domain."],
    "proprietary": ["Copyright 2021 Example Ltd. All rights reserved."],
    None: ["Licensed under the Eclipse Public License, version 2.0", "License: EPL-2.0",
           "You may not use this file without asking my brother first.", "Distributed under the Boost Software License.",
           "My driving licence was taken away.", "He went to MIT and got a license to fly.",
           "A professor explained the GNU General Public License to us.", "Why is the MIT License so popular?",
           "The commons are open to the general public.", "The shop has a license for beer", "Copyright 2020 the authors.",
           "Permission was granted to the old person.", "This is the fourth version of the apache helicopter."],
}


@pytest.fixture(scope="module")
def found(spark, request):
    """The family found for each line, by family expected; ordinary prose stands between the lines."""
    prose = "The river was high that year and nobody crossed it before spring."
    lines = [(family, line) for family, texts in LINES.items() for line in texts]
    documents = spark.createDataFrame([(i, f"{prose}\n{line}\n{prose}") for i, (_, line) in enumerate(lines)],
                                      "doc_id long, text string")
    rows = {r.doc_id: r for r in scan_licenses(documents).collect()}
    assert all(r.paragraph == 1 for r in rows.values())
    return [(family, rows[i].family if i in rows else None, line) for i, (family, line) in enumerate(lines)]


def test_precision_and_recall_of_each_family(found):
    expected, predicted, right = defaultdict(int), defaultdict(int), defaultdict(int)
    for family, guess, _ in found:
        expected[family] += 1
        predicted[guess] += 1
        right[family] += family == guess
    wrong = [row for row in found if row[0] != row[1]]
    for family in LINES:
        assert right[family] >= 0.8 * expected[family], wrong
        assert right[family] >= 0.8 * predicted[family], wrong


def test_notice_at_the_end_of_a_long_paragraph(spark):
    prose = "They walked along the shore and spoke about the weather of the last days. " * 40
    documents = spark.createDataFrame([(1, prose + "Licensed under the Apache License, Version 2.0."), (2, prose)],
                                      "doc_id long, text string")
    assert [(r.doc_id, r.family) for r in scan_licenses(documents).collect()] == [(1, "apache")]
