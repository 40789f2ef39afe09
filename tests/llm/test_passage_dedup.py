import random
import re
from itertools import groupby

import pyarrow as pa
import pytest

from blockgauge.llm.passage_dedup import deduplicated_passages, remove_repeated_passages
from blockgauge.llm.tables import read_documents
from blockgauge.llm.text_units import split_units
from tests.llm.texts import (
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_rows


def brute_force_dedup(rows):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        units = []
        for unit in re.findall(r"\S[^\n]*\s*", text):
            key = tuple(unit.lower().split())
            units.append((key in seen, unit))
            seen.add(key)
        runs = [
            (is_dup, "".join(u for _, u in run))
            for is_dup, run in groupby(units, lambda u: u[0])
        ]
        result[doc_id] = "".join(
            run for is_dup, run in runs if not is_dup or len(run.split()) < 25
        )
    return result


def test_whole_line_dedup_of_stored_documents_matches_brute_force(spark, typical_dir):
    docs_df = read_documents(spark, typical_dir).select("doc_id", "text")
    result_df = remove_repeated_passages(docs_df, max_words=None).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == brute_force_dedup(docs_df.collect())


def test_detects_all_long_duplicates_and_removes_only_duplicate_text(
    spark, typical_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(typical_dir, "documents")}
    seen = set()
    for row in sorted(deduplicated_passages(spark, typical_dir).collect()):
        text, duplicate_widths = texts[row.doc_id], set()
        words = split_words(text.lower())
        for width in (5, 49):
            for ngram in zip(*(words[shift:] for shift in range(width))):
                duplicate_widths |= {width} if hash(ngram) in seen else set()
                seen.add(hash(ngram))
        assert (49 in duplicate_widths) <= bool(row.removed) <= (5 in duplicate_widths)
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text


def test_passage_chunking_is_position_independent():
    rng = random.Random(0)
    for _ in range(200):
        vocabulary = ["a", "b.", "c", "é,", *map(str, range(rng.choice([0, 5, 500])))]
        passage = rng.choices(vocabulary, k=49)
        texts = [
            [*rng.choices(vocabulary, k=n), *passage, *vocabulary[:n]] for n in (0, 20)
        ]
        units = split_units(pa.array(map(" ".join, texts)), "line", 12)
        shifted_digests = set(units.digests[units.bounds[1] :])
        base_units = zip(units.digests[: units.bounds[1]], units.words)
        assert (
            units.words.max() <= 12
            and sum(n for digest, n in base_units if digest in shifted_digests) >= 25
        )


def test_removes_passage_within_line_and_keeps_short_phrase(spark):
    passage = generate_prose(0, 80, per_line=80).removesuffix(".")
    rows = [
        (1, f"Thank you.\nSee {passage} here"),
        (2, f"Thank you.\n😀 {passage.upper()} end"),
    ]
    first, second = sorted(
        remove_repeated_passages(make_texts_df(spark, rows)).collect()
    )
    assert (first.text, first.removed) == (rows[0][1], [])
    ((start, end),) = second.removed
    assert (
        rows[1][1][start:end].strip() in passage.upper()
        and second.n_removed_words >= 56
    )
    assert second.text == rows[1][1][:start] + rows[1][1][end:]


@pytest.mark.parametrize(
    ("unit", "remaining"), [("line", "new\n\n"), ("paragraph", "Ｏne  two\nnew\n\n")]
)
def test_keeps_top_ranked_line_or_paragraph(spark, monkeypatch, unit, remaining):
    monkeypatch.setattr("blockgauge.llm.rows.BROADCAST_ROWS", 0)
    rows = [
        (1, "Ｏne  two\nnew\n\nTHREE", 5),
        (2, "one two\n\nthree\n", 1),
        (0, "three", None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, trust long")
    result_df = remove_repeated_passages(docs_df, unit, None, min_words=1, rank="trust")
    assert dict(result_df.select("doc_id", "text").collect()) == {
        0: "",
        1: remaining,
        2: rows[1][1],
    }


def test_handles_nulls_long_texts_duplicate_rows_and_conflicting_columns(spark):
    long_text = generate_prose(1, 50_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (None, f"{long_text}\nmore"),
        (2, None),
        (3, ""),
        (4, "\n"),
        (5, "\n"),
    ]
    results = remove_repeated_passages(
        with_conflicting_columns(make_texts_df(spark, rows))
    ).collect()
    expected = [(doc_id, text if doc_id else "more") for doc_id, text in rows]
    assert sorted(((r.doc_id, r.text) for r in results), key=repr) == sorted(
        expected, key=repr
    )
    assert {(row.firsts, row.cut) for row in results} == {("extra", "extra")}


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_texts_df(spark, [])).collect() == []
