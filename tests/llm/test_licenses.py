"""Test license detection on notices embedded in synthetic text and on potential false positives."""

from basketloom.llm.license_rules import CATEGORIES, RESERVED, RULES, SENTENCES
from basketloom.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows_null_safe,
    documents,
    generate_words,
)

BSD = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT = """ * 3. Neither the name of Example Ltd nor the names of its contributors may be
 *    used to endorse or promote products derived from this software without specific prior
 *    written permission."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""

NOTICES = {
    BSD: (["All-Rights-Reserved", "BSD-2-Clause"], "permissive"),
    BSD + NO_ENDORSEMENT: (["All-Rights-Reserved", "BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    "some words RELEASED UNDER THE MIT LICENCE.!! MORE!!": (["MIT"], "permissive"),
    GPL.format("", "3"): (["GPL-3.0-or-later"], "copyleft"),
    GPL.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "weak_copyleft"),
    GPL.format("Affero ", "3"): (["AGPL-3.0-or-later"], "copyleft"),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "License: GPLv2": (["GPL-2.0-only"], "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0\nint x;": (["Apache-2.0"], "permissive"),
    "Subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Released under the MIT License. Art: CC BY-NC 4.0.": (
        ["MIT", "CC-BY-NC-4.0"],
        "non_commercial",
    ),
    "See creativecommons.org/licenses/by-nc-sa/2.5/": (
        ["CC-BY-NC-SA-2.5"],
        "non_commercial",
    ),
    "Creative Commons Attribution License, version 3.0": (["CC-BY-3.0"], "permissive"),
    "Text: CC BY-ND 2.0. Maps: CC BY.": (["CC-BY-ND-2.0", "CC-BY"], "no_derivatives"),
    "A Creative Commons Attribution-ShareAlike work.": (["CC-BY-SA"], "copyleft"),
    "Dedicated to the public domain under CC0 1.0.": (["CC0-1.0"], "public_domain"),
    "All rights reserved. All rights reserved.": (["All-Rights-Reserved"], "reserved"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "They studied at MIT and flew an Apache, version 2.": ([], "none"),
}


def scan_texts(spark, texts):
    return scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()


def test_rules_only_use_known_sentences_and_categories():
    used_sentence_ids = {
        token.rstrip("?") for rule in RULES for token in rule.sentences.split()
    }
    assert used_sentence_ids == set(SENTENCES)
    assert {rule.category for rule in RULES} == {*CATEGORIES, RESERVED}


def test_detects_licenses_by_sentence_order(spark):
    actual = {
        text: (row.licenses, row.category)
        for text, row in zip(NOTICES, scan_texts(spark, NOTICES))
    }
    assert actual == NOTICES


def test_reports_matched_and_unknown_sentences_at_end_of_long_text(spark):
    text = ". ".join(
        [
            *generate_words(1, 200_000),
            "A driving LICENCE is needed",
            MIT_GRANT + MIT_NOTICE,
        ]
    )
    (row,) = scan_texts(spark, [text])
    assert row.sentence_ids == ["MitGrant", "MitKeepNotice"]
    assert row.unknown_sentences == ["a driving license is needed"]


def test_handles_edge_cases_duplicate_rows_and_empty_input(spark):
    actual_df = scan_licenses(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    assert sort_rows_null_safe(actual_df.collect()) == sort_rows_null_safe(
        [(None, [], "none", [], [])] * 2 * len(EDGE_CASE_TEXTS)
    )
    assert scan_texts(spark, []) == []
