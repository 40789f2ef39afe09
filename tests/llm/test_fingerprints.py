import hashlib
import struct

import pytest
from pyspark.sql.functions import col

from blockgauge.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    fingerprint,
    fingerprint_documents,
    fingerprint_groups,
    update_fingerprint,
)
from tests.llm.texts import generate_prose, make_texts_df, with_conflicting_columns


def brute_force_fingerprint(text):
    lanes = [0] * 256
    for paragraph in filter(
        None, (line.strip() for line in (text or "").encode().split(b"\n"))
    ):
        digest = hashlib.shake_128(paragraph).digest(152)
        signs = [2 * int(bit) - 1 for byte in digest[128:] for bit in f"{byte:08b}"]
        lanes = [
            a + b for a, b in zip(lanes, [*struct.unpack("<64H", digest[:128]), *signs])
        ]
    return "".join(f"{lane % 65536:04x}" for lane in lanes)


def test_edge_case_texts_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "a\nb",
        " b\r\n\na",
        "a\nb\nb",
        "é😀",
        generate_prose(0, 5_000, per_line=1),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in [*texts, "a\nb"]])
    )
    actual = fingerprint_documents(docs_df).collect()
    assert len(actual) == len(texts) + 1
    fingerprints = {row.text: row.fingerprint for row in actual}
    assert fingerprints == {text: brute_force_fingerprint(text) for text in texts}
    assert fingerprints[None] == fingerprints[" \n"] == EMPTY_FINGERPRINT
    assert fingerprints["a\nb"] == fingerprints[" b\r\n\na"] != fingerprints["a\nb\nb"]


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        ("a\nb\nc", "d\na", "b", "a\na\nc\nd"),
        ("a", None, "a", ""),
        (None, "x", None, "x"),
    ]
    edits_df = spark.createDataFrame(
        edits, "old string, added string, gone string, new string"
    )
    fingerprints_df = edits_df.select(
        *(fingerprint(name).alias(name) for name in edits_df.columns)
    )
    assert all(
        a == b
        for a, b in fingerprints_df.select(
            update_fingerprint("old", "added", "gone"), "new"
        ).collect()
    )


def test_similarity_approximates_paragraph_jaccard(spark):
    lines = generate_prose(1, 2_400).split("\n")
    rows = [
        (n, "\n".join(lines[:100]), "\n".join(lines[n : n + 100]))
        for n in (0, 1, 33, 60, 100)
    ]
    pairs_df = spark.createDataFrame(rows, "shift long, text string, other string")
    similarity = dict(
        fingerprint_documents(pairs_df, ["other"])
        .select("shift", "near_other")
        .collect()
    )
    assert similarity == pytest.approx(
        {n: (100 - n) / (100 + n) for n in similarity}, abs=0.12
    )
    assert similarity[0] == 1 > similarity[1] and similarity[100] >= 0


def test_group_fingerprint_matches_concatenated_paragraphs(spark):
    rows = [(1, "a\nb"), (1, "c"), (None, "c\na"), (None, "b"), (None, None), (2, "a")]
    fingerprints_df = fingerprint_documents(make_texts_df(spark, rows))
    actual = dict(fingerprint_groups(fingerprints_df, ["doc_id"]).collect())
    assert actual == {
        1: brute_force_fingerprint("a\nb\nc"),
        None: brute_force_fingerprint("a\nb\nc"),
        2: brute_force_fingerprint("a"),
    }


def test_handles_empty_input(spark):
    docs_df = make_texts_df(spark, []).withColumn("other", col("text"))
    assert fingerprint_documents(docs_df, ["other"]).collect() == []
