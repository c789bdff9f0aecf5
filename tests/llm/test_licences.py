"""Tests for licence detection on synthetic licence notices."""

import pytest
from pyspark.sql.functions import lit

from judgeworks.llm.licence_catalog import COMMON_LICENCES
from judgeworks.llm.licences import filter_by_licence_category, scan_licences
from tests.llm.corpora import make_df

BSD_PREAMBLE = """/* Copyright (c) 2021, Example Inc. and others. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or
 * without modification, are permitted on these conditions:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software."

CASES = [
    (
        BSD_PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        BSD_PREAMBLE + BINARY_CLAUSE + SOURCE_CLAUSE,
        ["All-Rights-Reserved"],
        "restricted",
    ),
    (
        "# This program is free software: you can redistribute it and/or modify it under\n"
        "# the terms of the GNU General Public License as published by the Free Software\n"
        "# Foundation, either version 3 of the License, or (at your option) any later version.",
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "Licensed under the GNU Lesser General Public License v2.1.",
        ["LGPL-2.1"],
        "weak_copyleft",
    ),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "menu | home\nLICENSED UNDER THE APACHE LICENCE, VERSION 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    ("// SPDX-License-Identifier: MIT", ["MIT"], "permissive"),
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"], "permissive"),
    ("Licensed under CC BY-NC-SA 4.0. " * 3, ["CC-BY-NC-SA-4.0"], "restricted"),
    (
        "Licensed under CC BY-NC 4.0. Released under the MIT License.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        "Some prose. " * 100_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Use is governed by the Example Corporate Licence.", [], "unknown"),
    ("She studied at MIT under a copyright lawyer.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_licences_and_categories(spark):
    actual = sorted(
        scan_licences(make_df(spark, enumerate(case[0] for case in CASES))).collect()
    )
    assert [(row.licences, row.category) for row in actual] == [
        case[1:] for case in CASES
    ]
    expected_ids = "copyright all_rights_reserved bsd_permission bsd_source bsd_binary"
    assert actual[1].sentence_ids == expected_ids.split()


def test_category_filter_preserves_matching_rows_and_columns(spark):
    documents = make_df(spark, enumerate(case[0] for case in CASES)).withColumn(
        "category", lit(1)
    )
    categories = {"permissive", "none"}
    expected = [
        (i, case[0], 1) for i, case in enumerate(CASES) if case[2] in categories
    ]
    assert (
        sorted(map(tuple, filter_by_licence_category(documents, categories).collect()))
        == expected
    )
    with pytest.raises(ValueError, match="Choose categories"):
        filter_by_licence_category(documents, ["MIT"])


def test_rules_reference_only_known_sentences():
    referenced = {
        name.rstrip("?")
        for rule in COMMON_LICENCES.rules
        for name in rule.sentences.split()
    }
    assert referenced <= COMMON_LICENCES.sentences.keys()
