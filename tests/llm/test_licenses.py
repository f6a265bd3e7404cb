"""Test license detection on notices, full license texts and near misses."""

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text
from tests.support import assert_rows, collect_tuples
from veragauge.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2020 Somebody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software."
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "This permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY.'
GNU_TEMPLATE = """# You can redistribute it and/or modify it under the terms of the GNU {}General
# Public License as published by the Free Software Foundation; either version {} of the
# License, or (at your option) any later version."""

CASES = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "junk### line\nLicensed under CC BY-NC 4.0.\nmore": ["CC-BY-NC-4.0"],
    "Released under the MIT Licence.": ["MIT"],
    f"{make_random_text(1, 30_000)}. Licensed under the Apache License, Version 2.0.": [
        "Apache-2.0"
    ],
    "ALL RIGHTS RESERVED": ["All-Rights-Reserved"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "Licensed under the MIT license or the GPLv3.": ["GPL-3.0-only", "MIT"],
    "Distributed under the GPL.": ["GPL-1.0-or-later"],
    GNU_TEMPLATE.format("", 2): ["GPL-2.0-or-later"],
    GNU_TEMPLATE.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    GNU_TEMPLATE.format("Affero ", 3): ["AGPL-3.0-or-later"],
    BSD: ["BSD-2-Clause", "All-Rights-Reserved"],
    BSD + ENDORSEMENT_CLAUSE: ["BSD-3-Clause", "All-Rights-Reserved"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_NOTICE + MIT_GRANT: [],
    MIT_GRANT + "Something else. " * 4 + MIT_NOTICE: [],
    "This is not licensed under the MIT License.": [],
    "The MIT License is popular, and so is the Apache License 2.0.": [],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


def test_detects_licenses(spark):
    result_df = scan_licenses(documents(spark, enumerate(CASES))).select(
        "doc_id", "licenses"
    )
    assert sorted(collect_tuples(result_df)) == list(enumerate(CASES.values()))


def test_first_rule_takes_precedence_and_all_rows_are_preserved(spark):
    text = "All rights reserved. Released under the MIT License."
    rule_ids = ["RIGHTS_RESERVED", "UNDER_MIT"]
    expected = ("MIT", "permissive", ["MIT", "All-Rights-Reserved"], rule_ids)
    result_df = scan_licenses(documents(spark, [(1, text), (1, text), (None, None)]))
    assert_rows(
        result_df, [(1, *expected), (1, *expected), (None, None, "unknown", [], [])]
    )


def test_empty_corpus(spark):
    assert collect_tuples(scan_licenses(documents(spark, []))) == []
