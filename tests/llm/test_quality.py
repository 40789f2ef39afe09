"""Tests for the quality filters. All garbled text is synthetic."""

import base64
import math
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from blockgauge.llm import quality
from blockgauge.llm.vocabularies import resolve_vocabulary_path
from tests.llm.texts import (
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_rows


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_stored_documents_match_reference_counts_and_labels(spark, typical_dir):
    results = {
        row.doc_id: row
        for row in quality.quality_verdicts(spark, typical_dir).collect()
    }
    for row in read_rows(typical_dir, "documents"):
        assert results[row["doc_id"]][1:7] == base_counts(row["text"])
    passed_by_label = {0: [], 1: []}
    for label in read_rows(typical_dir, "labels"):
        result = results[label["doc_id"]]
        assert not (result.base_failed and result.kept)
        if not result.base_failed:
            passed_by_label[label["quality"]].append(result.kept)
    assert sum(passed_by_label[1]) > 0.98 * len(passed_by_label[1])
    assert sum(passed_by_label[0]) < 0.25 * len(passed_by_label[0])


def test_metrics_match_reference_tokenizer(spark):
    whitespace_text = "a a a a\n \n \nb#\x0bc\nb#\x0bc\n\u00a0"
    texts = [generate_prose(1, 30_000), whitespace_text, "𐌰𐌱 привет мир 1", "x", "1 2"]
    docs_df = make_documents_df(
        spark, [(n, text, "en", "s") for n, text in enumerate(texts)]
    )
    model = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(None, "piece_bpe_32k.model")
    )
    rows = sorted(quality.compute_text_metrics(docs_df).collect())
    for row, text in zip(rows, texts):
        assert tuple(
            row[name] for name in [*quality.BASE_METRIC_COLUMNS, "base_failed"]
        ) == base_counts(text)
        ids = [i for word in split_words(text) for i in model.encode(word)]
        equal_pairs = sum(n * (n - 1) for n in Counter(ids).values())
        entropy = math.log2((len(ids) * (len(ids) - 1) + 1) / (equal_pairs + 1))
        expected = (
            row.word_chars / len(ids),
            sum(map(model.is_byte, ids)) / len(ids),
            entropy,
        )
        assert tuple(row[name] for name in quality.BAND_RULES) == pytest.approx(
            expected
        )
    assert [row.script for row in rows] == ["latin", "latin", "cyrillic", "latin", None]


def test_bands_fall_back_from_language_to_script_to_default(spark):
    rng = random.Random(0)
    words = generate_prose(99, 200).split()
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(9)).decode() for _ in range(100)
    )
    cyrillic = generate_prose(7, 200).translate({97 + n: 0x430 + n for n in range(26)})
    cases = {
        -1: (base64_text, "xx", "chars_per_token", "latin/xx"),
        -2: (" and ".join(words), "xx", "token_entropy", "latin/xx"),
        -3: (generate_prose(98, 200), "rare", None, "latin"),
        -4: (generate_prose(97, 200), None, None, "latin"),
        -5: (cyrillic, "xx", None, None),
        -6: (" ".join(map(str, range(100))), "xx", "script", None),
        -7: (generate_prose(96, 49), "xx", "n_words", "latin/xx"),
        -8: (" ".join(words + words), "xx", "n_repeat_words", "latin/xx"),
    }
    rows = [(n, generate_prose(n, 200), "xx", "s") for n in range(80)]
    rows += [(n, text, lang, "s") for n, (text, lang, _, _) in cases.items()]
    results = {
        r.doc_id: r
        for r in quality.evaluate_quality(make_documents_df(spark, rows)).collect()
    }
    assert all(results[n].kept for n in range(80))
    assert {n: (results[n].reason, results[n].band) for n in cases} == {
        n: v[2:] for n, v in cases.items()
    }


def test_custom_bands_reject_byte_fallback(spark):
    bounds_type = "struct<low: double, high: double>"
    schema = ", ".join(
        ["band string", *(f"{name} {bounds_type}" for name in quality.BAND_RULES)]
    )
    bands_df = spark.createDataFrame(
        [("latin", (0.0, 9.0), (0.0, 0.0), (0.0, 99.0))], schema
    )
    rows = [
        (1, generate_prose(1, 90), "en", "s"),
        (2, generate_prose(2, 90) + " 𐌰", "en", "s"),
    ]
    result_df = quality.evaluate_quality(make_documents_df(spark, rows), bands=bands_df)
    assert dict(result_df.select("doc_id", "reason").collect()) == {
        1: None,
        2: "byte_fallback_share",
    }


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    valid_text = generate_prose(1, 120)
    rows = [(1, valid_text, None, None)] * 2 + [
        (1, "short", None, None),
        (None, valid_text, "en", "s"),
    ]
    rows += [(None, None, None, None), (2, "", "en", "s")]
    results = quality.drop_low_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.text, row.kept) for row in results) == {
        (1, valid_text, "extra"): 2,
        (None, valid_text, "extra"): 1,
    }


def test_handles_empty_input(spark):
    assert quality.drop_low_quality(make_documents_df(spark, [])).collect() == []
