"""Tests for license scanning. All files and copyright holders are synthetic."""

import math
import textwrap
from collections import Counter

import pytest

from blockgauge.llm.license_matching import LicenseMatcher, count_terms
from blockgauge.llm.license_templates import APACHE_NOTICE, MIT, LICENSE_TEMPLATES
from blockgauge.llm.licenses import detect_license_notice, scan_licenses
from blockgauge.llm.tables import read_documents
from tests.llm.texts import generate_prose, with_conflicting_columns

MATCHER = LicenseMatcher(LICENSE_TEMPLATES)
FILES_SCHEMA = "doc_id long, path string, text string"


def detect_license(text):
    return (MATCHER.find(text, 0.6) or {}).get("license")


def test_sparse_cosine_similarity_matches_dense():
    matcher = LicenseMatcher({"one": ["red green"], "two": ["green blue blue"]})
    rare_idf = 1 + math.log(2)
    log_tf = 1 + math.log(2)
    query = [1, rare_idf, rare_idf]
    template = [1, log_tf * rare_idf, 0]
    cosine = math.sumprod(query, template) / math.hypot(*query) / math.hypot(*template)
    assert matcher.nearest(count_terms("Green blue pink")) == (
        "two",
        pytest.approx(cosine),
    )


@pytest.mark.parametrize("name", LICENSE_TEMPLATES)
def test_detects_every_template_in_comment_header(name):
    for template in LICENSE_TEMPLATES[name]:
        header = "\n".join(f" * {line}" for line in textwrap.wrap(template, 70))
        assert (
            detect_license(
                f"/*\n * Copyright (c) 2020 Some Body\n *\n{header}\n */\nint x;"
            )
            == name
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        (
            "This project is released under the MIT licence, see LICENSE for details.",
            "MIT",
        ),
        ("License: GPLv2", "GPL-2.0"),
        (
            "Distributed under the GNU Lesser General Public License, version 3.",
            "LGPL-3.0",
        ),
        ("Available under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("A driving license takes three weeks.", None),
        ("MIT researchers license many patents to small firms each year.", None),
        ("License", None),
        ("Copyright 2020. All rights reserved.", None),
    ],
)
def test_detection_on_non_template_text(text, expected):
    assert detect_license(text) == expected


def test_detects_notices_in_stored_documents(spark, typical_dir):
    spdx_ids = {
        "MIT": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    results = (
        read_documents(spark, typical_dir)
        .select("text", detect_license_notice("text"))
        .collect()
    )
    assert any(notice for _, notice in results)
    for text, notice in results:
        lines = [
            line for line in text.split("\n") if "Licens" in line and " under " in line
        ]
        if notice:
            assert notice.license in {
                v for k, v in spdx_ids.items() if k in text[notice.start :]
            }
        else:
            assert not any(
                len(line) < 80 and key in line for line in lines for key in spdx_ids
            )


def test_files_inherit_from_nearest_license_file(spark):
    cases = {
        "a/LICENSE": (MIT, "MIT", "license_file"),
        "a/COPYING": ("Ask first.", "NOASSERTION", "license_file"),
        "a/x.py": ("pass", "MIT", "inherited"),
        "a/license.py": (None, "MIT", "inherited"),
        "./a//b/c/d/deep.py": ("", "MIT", "inherited"),
        "a/b/own.c": (f"{generate_prose(0, 50_000)}\nLicense: ISC", "ISC", "notice"),
        "a/v/Licence.md": (APACHE_NOTICE, "Apache-2.0", "license_file"),
        "a/v/w/y.py": ("pass", "Apache-2.0", "inherited"),
        "a/closed/LICENSE": (None, "NOASSERTION", "license_file"),
        "a/closed/z.py": ("pass", "NOASSERTION", "inherited"),
        "ab/x.py": ("pass", None, None),
        "top.py": ("pass", None, None),
        "": ("pass", None, None),
        None: ("MIT License", "MIT", "notice"),
    }
    rows = [(None, path, text) for path, (text, _, _) in cases.items()] * 2
    results = scan_licenses(
        with_conflicting_columns(spark.createDataFrame(rows, FILES_SCHEMA))
    ).collect()
    expected = {(path, *outcome): 2 for path, (_, *outcome) in cases.items()}
    assert Counter((row.path, row.license, row.evidence) for row in results) == expected
    assert {row.evidence_path for row in results if row.path == "a/v/w/y.py"} == {
        "a/v/Licence.md"
    }


def test_root_license_applies_to_all_non_null_paths(spark):
    rows = [(1, "LICENSE", MIT), (2, "/x/y.py", ""), (3, None, "")]
    result_df = scan_licenses(spark.createDataFrame(rows, FILES_SCHEMA)).select(
        "doc_id", "license"
    )
    assert dict(result_df.collect()) == {1: "MIT", 2: "MIT", 3: None}


def test_handles_empty_input(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).collect() == []
