"""Test base phrase matching against a brute-force scan, and notice detection on examples."""

import random
import re

from countinghouse.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    has_no_python_udfs,
    with_edge_case_texts,
)

LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}
LICENSE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "// SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
    "Permission is hereby granted, free of charge, to anyone obtaining a copy of the software and "
    "associated documentation files": ["mit"],
    "Permission is not granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": [],
    "Er kam mit dem Zug. The Apache flew under a license.": [],
}


def reference_license_scan(text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    labels_by_position = {
        i: label
        for i in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[i : i + phrase.count(b" ") + 1] == phrase.split()
    }
    first = min(labels_by_position, default=None)
    last = max(labels_by_position, default=None)
    return (
        len(words),
        len(labels_by_position),
        first,
        last,
        sorted(set(labels_by_position.values())),
    )


def test_counts_every_base_phrase_occurrence(spark):
    rng = random.Random(0)
    fragments = (
        "CC|by|cc-BY|general|Public license|all|rights\nreserved|all rights|é|ccby|by_2"
    )
    fragments = fragments.split("|")
    texts = [" ".join(rng.choices(fragments, k=n)) for n in range(1, 120)]
    docs_df = make_documents_df(
        spark,
        with_edge_case_texts(
            [*texts, f"{generate_text(1, 30_000)} cc by", "cc by " * 2000]
        ),
    )
    result_df = scan_licenses(docs_df)
    assert has_no_python_udfs(result_df)
    actual = [tuple(row)[:6] for row in result_df.collect()]
    expected = [
        (row.doc_id, *reference_license_scan(row.text)) for row in docs_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    docs_df = spark.createDataFrame(
        enumerate(LICENSE_NOTICES), "doc_id long, text string"
    )
    rows = sorted(scan_licenses(docs_df).collect())
    assert [row.labels for row in rows] == list(LICENSE_NOTICES.values())
    assert rows[0].score == 1 and 0.6 < rows[5].score < 1 and rows[6].score == 0


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, {})).count() == 0
