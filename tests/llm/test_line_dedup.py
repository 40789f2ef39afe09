import random

import pytest

from blockgauge.llm.line_dedup import deduplicated_lines, remove_repeated_lines
from blockgauge.llm.words import WHITESPACE_CHARS
from tests.llm.texts import uses_python_udf, make_texts_df, with_conflicting_columns
from tests.support import read_rows


def brute_force_dedup(rows, window=3):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [n for n, line in enumerate(lines) if line.strip(WHITESPACE_CHARS)]
        boundaries, removed = [0, *non_blank[1:], len(lines)], set()
        for i in range(len(non_blank) - window + 1):
            key = tuple(
                lines[n].strip(WHITESPACE_CHARS) for n in non_blank[i : i + window]
            )
            if key in seen:
                removed.update(range(boundaries[i], boundaries[i + window]))
            seen.add(key)
        retained_lines = [line for n, line in enumerate(lines) if n not in removed]
        result[doc_id] = "\n".join(retained_lines), sorted(removed)
    return result


def collect_results(result_df):
    rows = result_df.collect()
    for row in rows:
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))
        assert row.n_removed_lines == sum(end - start for start, end in row.removed)
    return {
        r.doc_id: (r.text, [n for span in r.removed for n in range(*span)])
        for r in rows
    }


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [(2, "x\na\nb\n\n  c\r\nd\ny\na\nb\nz"), (1, "a\nb\nc\nd"), (3, "b\nc")]
    assert collect_results(remove_repeated_lines(make_texts_df(spark, rows))) == {
        1: ("a\nb\nc\nd", []),
        2: ("x\ny\na\nb\nz", [1, 2, 3, 4, 5]),
        3: ("b\nc", []),
    }


@pytest.mark.parametrize(("window", "broadcast_rows"), [(1, 10**6), (3, 0)])
def test_random_texts_match_brute_force(spark, monkeypatch, window, broadcast_rows):
    monkeypatch.setattr("blockgauge.llm.rows.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(window)
    lines = [*"abcdefgé", "", " ", " a"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(-20, 60)
    ]
    rows.append((99, "\n".join(f"line {n % 20_000}" for n in range(30_000))))
    assert collect_results(
        remove_repeated_lines(make_texts_df(spark, rows), window)
    ) == brute_force_dedup(rows, window)


def test_stored_documents_match_brute_force_without_python_udfs(spark, typical_dir):
    result_df = deduplicated_lines(spark, typical_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(typical_dir, "documents")]
    assert collect_results(result_df) == brute_force_dedup(rows)
    assert not uses_python_udf(result_df)


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    text = "a\nb\nc"
    rows = [
        (1, text),
        (1, text),
        (1, "p\nq\nr"),
        (None, f"{text}\nd"),
        (2, None),
        (3, ""),
    ]
    results = remove_repeated_lines(
        with_conflicting_columns(make_texts_df(spark, rows))
    ).collect()
    actual = [(row.doc_id, row.text, row.n_lines) for row in results]
    expected = [
        (1, text, 3),
        (1, text, 3),
        (1, "p\nq\nr", 3),
        (None, "d", 4),
        (2, None, 0),
    ]
    assert sorted(actual, key=repr) == sorted([*expected, (3, "", 0)], key=repr)
    assert {(row["lines"], row["_id"]) for row in results} == {("extra", "extra")}


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_texts_df(spark, [])).collect() == []
