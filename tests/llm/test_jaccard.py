import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from blockgauge.llm import jaccard, shingles
from blockgauge.llm.components import connected_components
from tests.llm.texts import (
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_rows


def smallest_reachable(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def build_sets_and_edges(rows, percent, width):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[i : i + width]) for i in starts}
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return shingle_sets, edges


def brute_force_clusters(rows, percent=75, width=5):
    shingle_sets, edges = build_sets_and_edges(rows, percent, width)
    labels = smallest_reachable(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    )


def generate_near_duplicates(seed, vocab_size):
    """Generate texts by chaining small edits, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in (1, 3, 6, 9, 14, 25, 40, 70):
        variants = [[f"w{rng.randrange(vocab_size)}" for _ in range(size)]]
        for _ in range(35):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 8)):
                position = rng.choice([0, len(words), rng.randint(0, len(words))])
                replacement = [f"w{rng.randrange(vocab_size)}"] * rng.randint(0, 1)
                words[position : position + rng.randint(0, 1)] = replacement
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts, -50))


@pytest.mark.parametrize(
    ("percent", "width", "boundary", "vocabulary"),
    [(75, 5, None, 500), (75, 2, 1, 12), (60, 1, 12, 90), (80, 2, 1000, 40)],
)
def test_components_match_brute_force_for_any_boundary(
    spark, monkeypatch, percent, width, boundary, vocabulary
):
    monkeypatch.setattr(jaccard, "TILE", 4)
    monkeypatch.setattr("blockgauge.llm.rows.KEY_ROWS", 10)
    rows = generate_near_duplicates(percent + width, vocabulary)
    docs_df = make_texts_df(spark, rows)
    components_df = jaccard.near_duplicate_components(
        docs_df, percent / 100, width, boundary, 8_000
    )
    assert sorted(components_df.collect()) == brute_force_clusters(rows, percent, width)


@pytest.mark.parametrize("most_messages", [3, 512])
def test_shingle_frequencies_match_with_one_or_three_shuffles(
    spark, monkeypatch, most_messages
):
    monkeypatch.setattr(shingles, "MOST_MESSAGES", most_messages)
    rows = generate_near_duplicates(2, 30)
    shingle_sets, _ = build_sets_and_edges(rows, 75, 2)
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    ordered_sets = shingles.build_ordered_shingle_sets(
        make_texts_df(spark, rows), 2, Fraction(0), 2_000
    ).collect()
    actual = {
        row.doc_id: row.holders for row in ordered_sets if row.holders is not None
    }
    assert len(ordered_sets) == len(rows) and len(actual) > len(rows) / 2
    assert actual == {
        n: sorted(doc_freq[s] for s in shingle_sets[n] if doc_freq[s] > 1)
        for n in actual
    }


def test_finds_all_similar_pairs_between_distinct_sets(spark):
    rows = generate_near_duplicates(1, 60)
    shingle_sets, edges = build_sets_and_edges(rows, 75, 3)
    canonical_ids = {
        n: min(m for m in shingle_sets if shingle_sets[m] == shingle_sets[n])
        for n in shingle_sets
    }
    expected = [
        (
            b,
            a,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    assert_same_rows(
        jaccard.find_similar_pairs(make_texts_df(spark, rows), 0.75, 3, 15), expected
    )


def test_stored_documents_match_brute_force(spark, typical_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(typical_dir, "documents")]
    assert sorted(
        jaccard.near_duplicate_classes(spark, typical_dir).collect()
    ) == brute_force_clusters(rows)


def test_comparisons_scale_linearly_for_large_cluster(spark, monkeypatch):
    base = generate_prose(1, 150).split()
    pair_counts = []
    original_verify = jaccard._verified
    rows = [
        (n, " ".join([*base[: n % 150], f"own{n}", *base[n % 150 :]]))
        for n in range(1_500)
    ]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    components_df = jaccard.near_duplicate_components(make_texts_df(spark, rows))
    assert {row.component_id for row in components_df.collect()} == {0}
    assert sum(pair_counts) < 15 * len(rows)


def test_chooses_boundary_by_estimated_cost(spark):
    def get_boundary(doc_freq):
        rows = [
            (size, [0] * (size // 4 + 2), [doc_freq] * (size // 4 + 2))
            for size in (20, 400)
        ]
        prefixes_df = spark.createDataFrame(
            rows, "size long, prefix array<long>, holders array<int>"
        )
        return jaccard.choose_boundary(prefixes_df, Fraction(3, 4))

    assert (get_boundary(2), get_boundary(50)) == (1, 21)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    long_text = generate_prose(2, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Only Two"),
        (5, "only\ttwo"),
        (5, "only\ttwo"),
    ]
    rows += [
        (6, "É x"),
        (7, "é x"),
        (None, "only two"),
        (8, long_text),
        (9, f"{long_text} end"),
        (8, long_text),
    ]
    # A Jaccard similarity of 3/4 exactly meets the threshold; 3/5 does not.
    rows += [(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "y z a b c d e f g")]
    docs_df = with_conflicting_columns(make_texts_df(spark, rows))
    components = jaccard.near_duplicate_components(docs_df).collect()
    assert len(components) == len(rows)
    duplicate_of = {
        row.doc_id: row.component_id
        for row in components
        if row.doc_id != row.component_id
    }
    assert duplicate_of == {5: 4, 9: 8, 11: 10}
    deduplicated = jaccard.drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 2, 3, 4, 6, 7, None, 8, 10, 12]
    )
    assert {row["count"] for row in deduplicated} == {"extra"}


def test_collapses_heavily_duplicated_rows(spark, monkeypatch):
    monkeypatch.setattr("blockgauge.llm.rows.RUN_ROWS", 100)
    text = generate_prose(3, 60)
    other_text = generate_prose(4, 30)
    rows = (
        [(7, text)] * 301
        + [(None, text)] * 200
        + [(7, other_text), (2, f"{text} end"), (9, other_text)]
    )
    docs_df = make_texts_df(spark, rows)
    collapsed = shingles.build_ordered_shingle_sets(
        docs_df, 5, Fraction(3, 4)
    ).collect()
    assert sorted(row.rows for row in collapsed) == [1, 1, 1, 200, 301]
    assert Counter(
        map(tuple, jaccard.near_duplicate_components(docs_df).collect())
    ) == {
        (7, 56, 2): 301,
        (None, 56, None): 200,
        (7, 26, 2): 1,
        (2, 57, 2): 1,
        (9, 26, 2): 1,
    }


def test_handles_empty_input(spark):
    assert jaccard.drop_near_duplicates(make_texts_df(spark, [])).collect() == []


@pytest.mark.parametrize("task_links", [10, 10_000])
def test_connected_components_of_chain_and_star_graphs(spark, task_links):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], n) for n in nodes[200:350]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links
    )
    expected = smallest_reachable(nodes, edges)
    assert sorted(components_df.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )
