"""Tests for detecting licenses from their sentences and sentence order. All copyright holders are fictitious."""

import random

import pytest

from ledgerloom.llm.licenses import scan_licenses
from tests.llm.support import assert_rows_equal, documents
from tests.support import as_tuples

BSD_GRANT = """ * Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above\n *    copyright notice and this list.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSE = """ * 3. Neither the name of Example nor those of its contributors may be used to endorse or promote
 *    products derived from this software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software, to use it:\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_HEADER = """# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1
# of the License, or (at your option) any later version."""

NOTICES = {
    "a | b |\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Released under the MIT Licence. More prose.": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License": [
        "CC-BY-SA-3.0"
    ],
    "Shared under CC-BY": ["LicenseRef-CC-BY"],
    "Released under the AGPLv3 or later.": ["AGPL-3.0-or-later"],
    "All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nint main": ["Apache-2.0", "MIT"],
    "// SPDX-License-Identifier: MIT\nint main": ["MIT"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    GNU_HEADER: ["LGPL-2.1-or-later"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ENDORSE + AS_IS: ["BSD-3-Clause"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + AS_IS: ["BSD-2-Clause"],
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: [],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + "Adverts must name us.\n" + BSD_ENDORSE: [],
    MIT_GRANT + MIT_NOTICE + AS_IS: ["MIT"],
    MIT_GRANT + AS_IS: ["MIT-0"],
    MIT_GRANT + "Only on Sundays. " + MIT_NOTICE: [],
    "This is not licensed under the MIT License.": [],
    "The GPL and the MIT License differ. It was published by MIT Press.": [],
    "Released under MIT.": ["MIT"],
    "Distributed under Apache 2.0.": ["Apache-2.0"],
    "Available under MPL 2.0.": ["MPL-2.0"],
    "Released under BSD 3-Clause.": ["BSD-3-Clause"],
    "Governed by EPL 2.0.": ["EPL-2.0"],
    "Offered under ISC or BSL 1.0.": ["BSL-1.0", "ISC"],
    "Released under Example 1.0 or MIT.": ["MIT"],
    "All rights reserved. Released under Apache 2.0.": ["Apache-2.0"],
    "Not released under MIT.": [],
    "Released under GPL 2. It needs Python 3.8 or later.": ["GPL-2.0-only"],
    "Released under GPL 2 for Python 3.8+.": ["GPL-2.0-only"],
    "// SPDX-License-Identifier: GPL-2.0+\nint main": ["GPL-2.0-or-later"],
    "Licensed under the GPLv3+.": ["GPL-3.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "All rights reserved. This file is part of Bar. Licensed under the Apache License, Version 2.0.": [
        "Apache-2.0"
    ],
    "All rights reserved.\nAll rights reserved.\n" + MIT_GRANT + MIT_NOTICE: ["MIT"],
    "All rights reserved. Use of this source code is governed by a BSD-style license.": [
        "LicenseRef-BSD"
    ],
}
RESERVED = "All rights reserved. "
PROSE = "It rains. "
LEGALESE = "Ask for permission. "
DENIAL = "Not released under MIT. "
GRANTS_BY_NAME = {
    "Released under Apache 2.0. ": "Apache-2.0",
    "Licensed under GPLv3+. ": "GPL-3.0-or-later",
}
CLAUSE_SEQUENCES = {
    (BSD_GRANT.partition(" *\n")[2], BSD_SOURCE, BSD_BINARY): "BSD",
    (MIT_GRANT, MIT_NOTICE): "MIT",
    (MIT_GRANT, AS_IS + " "): "MIT-0",
    **{(sentence,): name for sentence, name in GRANTS_BY_NAME.items()},
}


def plainly_matched(sentences: list[str]) -> list[str]:
    """Return the expected licenses for a list of the sentences defined above, without using regular expressions."""
    licenses = set()
    grants = {sequence[0] for sequence in CLAUSE_SEQUENCES}
    for index, sentence in enumerate(sentences):
        if sentence == RESERVED and not grants & set(sentences[index:]):
            licenses.add("LicenseRef-All-Rights-Reserved")
        for sequence, name in CLAUSE_SEQUENCES.items():
            if tuple(sentences[index : index + len(sequence)]) == sequence:
                remaining = sentences[index + len(sequence) :]
                if name != "BSD":
                    licenses.add(name)
                elif remaining[:1] == [BSD_ENDORSE]:
                    licenses.add("BSD-3-Clause")
                elif [
                    candidate
                    for candidate in remaining
                    if candidate not in (PROSE, LEGALESE)
                ][:1] != [BSD_ENDORSE]:
                    licenses.add("BSD-2-Clause")
    return sorted(licenses)


@pytest.fixture(scope="module")
def found(spark):
    return dict(
        as_tuples(
            scan_licenses(documents(spark, enumerate(NOTICES))).select(
                "document.text", "licenses"
            )
        )
    )


@pytest.mark.parametrize("text", NOTICES, ids=range(len(NOTICES)))
def test_detects_licenses_in_notices(found, text):
    assert found[text] == NOTICES[text]


def test_random_sentence_sequences_match_reference_implementation(spark):
    rng = random.Random(1)
    single_sentences = [
        *(sentence for sequence in CLAUSE_SEQUENCES for sentence in sequence),
        RESERVED,
        PROSE,
        LEGALESE,
        DENIAL,
    ]
    fragments = [
        *CLAUSE_SEQUENCES,
        *CLAUSE_SEQUENCES,
        *zip(single_sentences),
        *zip([BSD_ENDORSE, PROSE, RESERVED] * 3),
    ]
    sentence_lists = [
        [
            sentence
            for fragment in rng.choices(fragments, k=rng.randrange(6))
            for sentence in fragment
        ]
        for _ in range(1500)
    ]
    scanned_df = scan_licenses(
        documents(spark, enumerate(map("".join, sentence_lists)))
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "licenses"),
        enumerate(map(plainly_matched, sentence_lists)),
    )


def test_detects_notices_in_very_long_documents(spark):
    texts = [
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + PROSE * 200_000,
        (RESERVED + PROSE) * 20_000,
    ]
    texts.append(RESERVED + PROSE * 200_000 + "Released under MIT.")
    expected = [
        (0, ["BSD-2-Clause"]),
        (1, ["LicenseRef-All-Rights-Reserved"]),
        (2, ["MIT"]),
    ]
    assert_rows_equal(
        scan_licenses(documents(spark, enumerate(texts))).select("doc_id", "licenses"),
        expected,
    )


def test_common_phrases_are_not_classified_as_legal_sentences(spark):
    texts = [
        "Sooner or later it rains.",
        "It is not covered by snow.",
        "Install PHP 5 and Apache 2.",
        "It was published by MIT.",
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    assert_rows_equal(
        scanned_df.select("licenses", "sentence_ids"), [([], [])] * len(texts)
    )


def test_handles_edge_case_rows_and_selects_strictest_license(spark):
    tied_text = "Released under the MIT License. Licensed under the Apache License 2.0."
    long_text = (
        "Released under the MIT License. "
        + "Some words. " * 50_000
        + "Ask for permission. All rights reserved"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, tied_text),
        (None, tied_text),
        (3, long_text),
        (4, "license " + "x" * 500_000),
    ]
    expected = [
        *((doc_id, None, None, [], 0) for doc_id in (1, 2)),
        *[(None, "Apache-2.0", "permissive", ["NAMES-MIT", "NAMES-Apache-2.0"], 0)] * 2,
        (
            3,
            "LicenseRef-All-Rights-Reserved",
            "proprietary",
            ["NAMES-MIT", "UNKNOWN", "RESERVED"],
            1,
        ),
        (4, None, None, ["UNKNOWN"], 1),
    ]
    assert_rows_equal(
        scan_licenses(documents(spark, rows)).drop("licenses", "document"), expected
    )


def test_scan_uses_no_python_udf_or_shuffle_and_handles_empty_table(spark, capsys):
    scanned_df = scan_licenses(
        spark.range(5)
        .filter("id > 9")
        .selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    )
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert "Range" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange")
    )
    assert as_tuples(scanned_df) == []
