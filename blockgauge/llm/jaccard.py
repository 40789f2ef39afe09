"""Near-duplicate clustering using an exact, size-aware Jaccard similarity join on word shingles.

Candidates are generated by prefix filtering: when all sets are sorted rarest shingle first, two
similar sets share at least two shingles in their short prefixes. Following Deng, Tao and Li,
"Overlap set similarity joins with theoretical guarantees" (2018), small sets are matched by
enumerating those two-shingle subsets, while large sets scan the posting lists of their shingles.
The size boundary between the two strategies is chosen to minimize the estimated cost.

Clustering only needs enough edges to connect each component. One pivot per posting list is
therefore compared first, and documents already in the same component are skipped afterwards. This
keeps the cost linear for a large cluster of near-duplicates, while still verifying every pair that
could merge two components.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from blockgauge.llm.components import connected_components
from blockgauge.llm.rows import (
    join_salted_by_count,
    only,
    expand_duplicate_rows,
    drop_conflicting_columns,
)
from blockgauge.llm.shingles import BLOCK_BYTES, build_ordered_shingle_sets
from blockgauge.llm.tables import read_documents
from blockgauge.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    join_many_to_one,
)
from blockgauge.operators.selection import get_latest_per_key
from blockgauge.session import using_settings
from blockgauge.storage import materialize, staged

# Cost of one pivot round, in comparisons per posting. Longer posting lists trigger more rounds.
ROUND_COST = 8

# Approximate number of postings per tile when scanning a posting list.
TILE = 1_000

# Let a step that writes a table release its shuffle files as soon as it finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

POSTING_COLUMNS = ["signature", "weight", "doc_id", "size", "reach", "scans"]


def near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    size_boundary: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    A text's shingle set holds its distinct ``width``-word n-grams, with A-Z lowercased; a shorter
    text forms a single shingle. Two documents are connected if the Jaccard similarity of their sets
    is at least ``threshold``, which must exceed 0.5. Sets with at least ``size_boundary`` shingles
    are treated as large; this affects performance only, never the result.

    A text that is null or has no words has an empty set and matches nothing. Long texts are not
    truncated. Rows that share an id, including duplicate rows, form one document with the edges of
    all its texts. A row with a null id matches nothing and gets a null component. Ties between sets
    are broken by the smaller id. Other columns are ignored. Empty input produces empty output.
    """
    min_similarity = _parse_threshold(threshold)
    with _stage_shingle_sets(docs, min_similarity, width, block_bytes) as sets:
        labels = _compute_component_labels(sets, min_similarity, size_boundary)
        labelled = _attach_component_labels(
            sets.selectExpr("doc_id", "size AS n_shingles", "rows"), labels
        )
        return materialize(
            expand_duplicate_rows(labelled).withColumnRenamed(
                "component", "component_id"
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    size_boundary: int | None = None,
) -> DataFrame:
    """Return the edges of ``near_duplicate_components``: ids ``a`` > ``b`` and ``similarity``.

    Documents with identical sets are paired only with the smallest id among them, which represents
    them in all other pairs. The pair count is quadratic in the number of distinct near-duplicates
    in a cluster, so prefer ``near_duplicate_components`` if only the clusters are needed.
    """
    min_similarity = _parse_threshold(threshold)
    with _stage_shingle_sets(docs, min_similarity, width, BLOCK_BYTES) as sets:
        duplicate_edges, postings = _build_inverted_index(
            sets, min_similarity, size_boundary
        )
        postings = materialize(_filter_unresolved_postings(postings))
        edges = _verified(
            _scan_posting_lists(
                postings, _build_probes(postings, min_similarity), min_similarity
            ),
            sets,
            min_similarity,
        )
        return materialize(
            edges.union(duplicate_edges.withColumn("similarity", lit(1.0))).distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, plus all rows with a null id.

    If several rows share a retained id, one row with the maximum ``text`` value is kept. All
    columns pass through.
    """
    docs = drop_conflicting_columns(docs, ["doc_id", "text"])
    components = near_duplicate_components(docs, threshold, width)
    id_counts = components.groupBy(
        "doc_id", expr("doc_id = component_id AS leads")
    ).count()
    duplicate_ids = broadcast_if_small(id_counts.filter("NOT leads OR count > 1"))
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti")
    repeated_canonical_ids = duplicate_ids.filter("leads")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    canonical_docs = get_latest_per_key(
        docs.join(repeated_canonical_ids, "doc_id", "left_semi"), ["doc_id"], ["text"]
    )
    return unique_docs.unionByName(canonical_docs)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents using five-word shingles and a similarity threshold of 0.75."""
    return near_duplicate_components(read_documents(spark, data_dir))


def choose_boundary(prefixes: DataFrame, least: Fraction) -> int:
    """Return the set size from which scanning posting lists is cheaper than enumerating subsets.

    Costs are aggregated into logarithmic size buckets, four per power of two, so at most 128 rows
    are collected to the driver.
    """
    prefix_length = size("prefix").cast("long")
    scan_cost = aggregate(
        "holders",
        lit(0.0),
        lambda acc, doc_freq: acc + F.least(doc_freq, lit(ROUND_COST)),
    )
    size_buckets = prefixes.groupBy(floor(4 * log2("size"))).agg(
        F.max("size").alias("size"),
        F.sum(prefix_length * (prefix_length - 1) / 2).alias("subsets"),
        F.sum(prefix_length).alias("listing"),
        F.sum(scan_cost).alias("scanning"),
    )
    costs = size_buckets.collect()

    def estimate_cost(size_boundary: int) -> float:
        small_buckets = [row for row in costs if row.size < size_boundary]
        return (
            sum(row.subsets for row in small_buckets)
            + sum(
                row.listing
                for row in small_buckets
                if row.size >= least * size_boundary
            )
            + sum(row.scanning for row in costs if row.size >= size_boundary)
        )

    return min(sorted([1, *(row.size + 1 for row in costs)]), key=estimate_cost)


def _parse_threshold(threshold: float) -> Fraction:
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    if not Fraction(1, 2) < min_similarity <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    return min_similarity


@contextmanager
def _stage_shingle_sets(
    docs: DataFrame, least: Fraction, width: int, block_bytes: int
) -> Iterator[DataFrame]:
    if width < 1:
        raise ValueError("a shingle holds at least one word")
    texts = only(docs, "doc_id", "text").withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    with (
        using_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF),
        staged(build_ordered_shingle_sets(texts, width, least, block_bytes)) as sets,
    ):
        yield sets


def _build_inverted_index(
    sets: DataFrame, least: Fraction, size_boundary: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return edges from exact duplicates to their originals, and postings for other documents."""
    duplicates = broadcast_if_small(_find_exact_duplicates(sets))
    prefixes = materialize(
        _compute_prefixes(sets, least).join(
            duplicates, ["doc_id", "digest"], "left_anti"
        )
    )
    postings = _postings(
        prefixes, size_boundary or choose_boundary(prefixes, least), least
    )
    labelled_postings = postings.withColumn("component", col("doc_id"))
    return duplicates.selectExpr("doc_id AS a", "original AS b"), labelled_postings


def _compute_component_labels(
    sets: DataFrame, least: Fraction, size_boundary: int | None
) -> DataFrame:
    def merge_components(known_edges: DataFrame, candidates: DataFrame) -> DataFrame:
        new_edges = _verified(candidates, sets, least).select("a", "b")
        return connected_components(known_edges.union(new_edges))

    edges, postings = _build_inverted_index(sets, least, size_boundary)
    # Start with the document that has the fewest rarer shingles, as it most likely matches the rest.
    pivot_order = col("size") - col("reach")
    previous_cost = None
    with ExitStack() as stack:
        for seed in count():
            postings = materialize(_assign_pivots(postings, pivot_order))
            labels = merge_components(edges, _find_pivot_pairs(postings, least))
            edges = labels.toDF("a", "b")
            unresolved = _filter_unresolved_postings(
                _attach_component_labels(postings.select(*POSTING_COLUMNS), labels)
            )
            postings = stack.enter_context(staged(unresolved))
            if not (n_unresolved := postings.count()):
                return labels
            probes = _build_probes(postings, least)
            scan_cost = probes.select(F.sum("length")).first()[0] or 0
            if scan_cost <= ROUND_COST * n_unresolved or (
                previous_cost and scan_cost > 0.9 * previous_cost
            ):
                break
            random_rank = shiftrightunsigned(
                xxhash64("doc_id", "signature", lit(seed)), 1
            )
            pivot_order, previous_cost = (
                when(col("is_outsider"), -random_rank).otherwise(1),
                scan_cost,
            )
        return merge_components(edges, _scan_posting_lists(postings, probes, least))


def _find_exact_duplicates(sets: DataFrame) -> DataFrame:
    """Return documents with the same set as a smaller id, with the smallest id as ``original``."""
    digests = sets.filter("size > 0 AND doc_id IS NOT NULL").select("digest", "doc_id")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    joined = join_salted_by_count(
        digests, groups.filter("n > 1"), ["digest"], "n", "doc_id"
    )
    return joined.filter("doc_id != original")


def _compute_prefixes(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return each set's prefix of shared shingles, of which any similar set contains at least two.

    ``skipped`` is the number of rarer shingles that precede the prefix.
    """
    min_overlap = (
        f"({least.numerator} * size + {least.denominator - 1}) div {least.denominator}"
    )
    prefix_length = f"int(size(shared) - {min_overlap} + 2)"
    return sets.filter("shared IS NOT NULL").selectExpr(
        "doc_id",
        "digest",
        "size",
        "size - size(shared) AS skipped",
        f"slice(shared, 1, {prefix_length}) AS prefix",
        f"slice(holders, 1, {prefix_length}) AS holders",
    )


def _postings(prefixes: DataFrame, size_boundary: int, least: Fraction) -> DataFrame:
    """Build the posting lists, each keyed by a ``signature`` of ``weight`` shared shingles.

    ``reach`` is an upper bound on the overlap, assuming the signature holds the second common
    shingle. A small set is also indexed by single shingles if a large set could match it, but it
    never probes those lists (``scans`` is false).
    """
    is_large = col("size") >= size_boundary
    shingles = prefixes.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).withColumn("reach", expr("size - skipped - greatest(place - 1, 0)"))
    single_postings = shingles.filter(
        col("size") * least.denominator >= size_boundary * least.numerator
    )
    single_postings = single_postings.withColumns(
        {"signature": col("shingle"), "weight": lit(1), "scans": is_large}
    )
    subset_postings = shingles.filter(~is_large).selectExpr(
        "*", "explode(slice(prefix, 1, place)) AS rarer"
    )
    subset_postings = subset_postings.withColumns(
        {
            "signature": xxhash64("rarer", "shingle"),
            "weight": lit(2),
            "scans": lit(True),
        }
    )
    return single_postings.select(*POSTING_COLUMNS).union(
        subset_postings.select(*POSTING_COLUMNS)
    )


def _member() -> Column:
    return struct("doc_id", "component", "size", "reach", "scans")


def _is_candidate_pair(one: Column, other: Column, least: Fraction) -> Column:
    max_overlap = F.least(one["reach"], other["reach"])
    return (
        (one["component"] != other["component"])
        & (one["scans"] | other["scans"])
        & _meets_threshold(max_overlap, one["size"] + other["size"], least)
    )


def _meets_threshold(overlap: Column, size_sum: Column, least: Fraction) -> Column:
    """Check whether this overlap and sum of set sizes give a Jaccard similarity >= ``least``."""
    return overlap * (least.numerator + least.denominator) >= size_sum * least.numerator


def _assign_pivots(postings: DataFrame, order: Column) -> DataFrame:
    """Attach each list's ``pivot`` to its postings, dropping lists that cannot produce a pair."""
    top_ranked = F.min(struct(~col("scans"), order, _member().alias("pivot")))
    list_stats = postings.groupBy("signature").agg(
        top_ranked["pivot"].alias("pivot"), F.count("*").alias("n")
    )
    postings = postings.select(*POSTING_COLUMNS, "component")
    pivots = list_stats.filter("n > 1 AND pivot.scans")
    return join_salted_by_count(postings, pivots, ["signature"], "n", "doc_id")


def _find_pivot_pairs(postings: DataFrame, least: Fraction) -> DataFrame:
    """Return the candidate pairs between each pivot and the other postings in its list."""
    candidates = postings.filter(_is_candidate_pair(col("pivot"), _member(), least))
    return candidates.selectExpr("doc_id AS a", "pivot.doc_id AS b").distinct()


def _attach_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    labels = labels.toDF("doc_id", "component")
    lookup = broadcast(labels) if labels.count() <= BROADCAST_ROWS else labels
    joined = df.join(lookup, "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep the posting lists that span multiple components.

    ``is_outsider`` flags postings that are not in their list's largest component.
    """
    component_counts = postings.groupBy("signature", "component").count()
    list_stats = component_counts.groupBy("signature").agg(
        F.sum("count").alias("length"),
        F.count("*").alias("classes"),
        F.max(struct("count", "component"))["component"].alias("largest"),
    )
    list_stats = list_stats.filter("classes > 1").drop("classes")
    joined = join_salted_by_count(
        postings, list_stats, ["signature"], "length", "doc_id"
    )
    return joined.withColumn("is_outsider", expr("component != largest")).drop(
        "largest"
    )


def _build_probes(postings: DataFrame, least: Fraction) -> DataFrame:
    """Build a probe for each ``is_outsider`` posting and each ``size`` it could match in its list.

    All ``length`` postings of a given size are kept or pruned together, which avoids pairwise
    comparisons among the many copies that are too heavily edited to meet the threshold.
    """
    size_groups = postings.groupBy("signature", "size")
    size_groups = materialize(
        size_groups.agg(F.max("reach").alias("reach"), F.count("*").alias("length"))
    )
    probe_postings = postings.filter("is_outsider").select(
        "signature", _member().alias("one")
    )
    max_overlap = F.least("one.reach", "reach")
    size_sum = col("one.size") + col("size")
    candidates = join_many_to_one(probe_postings, size_groups, ["signature"], ["one"])
    return materialize(
        candidates.filter(_meets_threshold(max_overlap, size_sum, least)).drop("reach")
    )


def _scan_posting_lists(
    postings: DataFrame, probes: DataFrame, least: Fraction
) -> DataFrame:
    """Probe posting lists tile by tile for unconnected pairs that share at least two shingles."""
    join_keys = ["signature", "size"]
    n_tiles = ceil(col("length") / TILE)
    probed_groups = probes.select(
        *join_keys, "length", n_tiles.alias("tiles")
    ).distinct()
    tiled_postings = join_salted_by_count(
        postings, probed_groups, join_keys, "length", "doc_id"
    ).select(
        *join_keys,
        "weight",
        "is_outsider",
        _member().alias("other"),
        pmod(xxhash64("doc_id"), "tiles").alias("tile"),
    )
    probe, posting = col("one"), col("other")
    ids = probe["doc_id"], posting["doc_id"]
    return (
        probes.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
        .join(tiled_postings, [*join_keys, "tile"])
        .filter(
            _is_candidate_pair(probe, posting, least)
            & (~col("is_outsider") | (ids[0] < ids[1]))
        )
        .groupBy(greatest(*ids).alias("a"), F.least(*ids).alias("b"))
        .agg(F.sum("weight").alias("shared"))
        .filter("shared >= 2")
        .drop("shared")
    )


def _verified(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard ``similarity`` meets the threshold."""
    pairs = materialize(pairs)
    sets = sets.filter("shared IS NOT NULL").select("doc_id", struct("size", "shared"))
    if pairs.count() <= BROADCAST_ROWS:
        candidate_ids = pairs.select(explode(array("a", "b")).alias("doc_id"))
        sets = sets.join(broadcast(candidate_ids), "doc_id", "left_semi")
    with_left_set = materialize(
        join_many_to_one(pairs, sets.toDF("a", "one"), ["a"], ["b"])
    )
    with_both_sets = join_many_to_one(
        with_left_set, sets.toDF("b", "other"), ["b"], ["a"]
    )
    overlap = size(array_intersect("one.shared", "other.shared")).cast("long")
    size_sum = col("one.size") + col("other.size")
    similarity = (overlap / (size_sum - overlap)).alias("similarity")
    return with_both_sets.filter(_meets_threshold(overlap, size_sum, least)).select(
        "a", "b", similarity
    )
