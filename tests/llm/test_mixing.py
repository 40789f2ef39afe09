import random

import numpy as np
import pytest

from blockgauge.llm.mixing import mix_sources, explode_copies, source_mix
from tests.llm.texts import (
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_rows


def expected_mix_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name for name, weight in weights.items() if scale * weight > 2 * sizes[name]
        ]
        if not capped:
            break
        for name in capped:
            targets[name], _ = 2 * sizes[name], weights.pop(name)
    return targets | {name: scale * weight for name, weight in weights.items()}


def test_stored_documents_approximate_targets_without_python_udfs(spark, typical_dir):
    result_df = source_mix(spark, typical_dir)
    mix_pdf = result_df.toPandas()
    sizes = {
        r["doc_id"]: len(split_words(r["text"]))
        for r in read_rows(typical_dir, "documents")
    }
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == sizes
    targets = expected_mix_targets(mix_pdf.groupby("source")["size"].sum().to_dict())
    for source, source_pdf in mix_pdf.groupby("source"):
        assert np.allclose(source_pdf.target, targets[source], rtol=1e-12)
        assert (source_pdf.source_size == source_pdf["size"].sum()).all()
        assert (
            abs(source_pdf.taken.sum() - targets[source])
            <= source_pdf["size"].max() / 2
        )
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    assert not uses_python_udf(result_df)


def test_samples_documents_with_weighted_inclusion_probabilities(spark):
    rng = random.Random(0)
    rows = [(n, "hot", rng.randint(1, 50), 1 + 2 * (n % 2)) for n in range(6_000)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, source string, words long, score long"
    )
    options = dict(weights={"hot": 1}, budget=1.4, size="words", preference="score")
    mix_pdf = mix_sources(docs_df, **options).toPandas().sort_values("doc_id")
    by_score = mix_pdf.groupby("score")[["inclusion", "copies"]].mean()
    assert np.allclose(by_score.inclusion, [0.2, 0.6], atol=0.01)
    assert np.allclose(by_score.copies, [1.2, 1.6], atol=0.03)
    assert abs(mix_pdf.taken.sum() - 1.4 * mix_pdf.words.sum()) <= 25
    repartitioned_pdf = (
        mix_sources(docs_df.repartition(5), **options).toPandas().sort_values("doc_id")
    )
    assert list(repartitioned_pdf.copies) == list(mix_pdf.copies)


def test_handles_null_and_empty_sources_duplicate_rows_and_conflicting_columns(spark):
    # Sources sort in code point order: "Z", "a", "\uffff", "😀", null.
    doc_specs = [
        (1, 10, "Z"),
        (1, 10, "Z"),
        (None, 30_000, "a"),
        (3, 0, "\uffff"),
        (4, 7, "😀"),
    ]
    rows = [
        (doc_id, "w " * n, None, source)
        for doc_id, n, source in [*doc_specs, (5, 5, None)]
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (6, None, None, "Z")])
    )
    mix_df = mix_sources(docs_df)
    results = mix_df.collect()
    expected = expected_mix_targets(
        {"Z": 20, "a": 30_000, "\uffff": 0, "😀": 7, None: 5}
    )
    assert {row.source: row.target for row in results} == pytest.approx(expected)
    copies = sorted((row.doc_id, row.copies) for row in results if row.doc_id)
    assert copies == [(1, 2), (1, 2), (3, 0), (4, 2), (5, 2), (6, 0)]
    assert {(row.key, row.unit, row.plan) for row in results} == {("extra",) * 3}
    assert explode_copies(mix_df).count() == sum(row.copies for row in results)


@pytest.mark.parametrize(("budget", "copies"), [(1.1, 1), (1.9, 2)])
def test_duplicate_rows_are_sampled_as_one_document(spark, budget, copies):
    docs_df = make_documents_df(spark, 100 * [(1, "a b c", "en", "web")])
    assert [
        row.copies for row in mix_sources(docs_df, budget=budget).collect()
    ] == 100 * [copies]


def test_source_without_weight_is_not_sampled(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b", "en", "wanted"), (2, "c d e f", "en", "other")]
    )
    mix_df = mix_sources(docs_df, {"wanted": 1})
    assert sorted(mix_df.select("doc_id", "target", "taken").collect()) == [
        (1, 4, 4),
        (2, 0, 0),
    ]


def test_handles_empty_input(spark):
    assert mix_sources(make_documents_df(spark, [])).collect() == []
