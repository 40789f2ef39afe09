"""Mix sources to target weights with Pareto order sampling, using only built-in functions.

Each source is first replicated as many whole times as fit in its target. The remainder is a sample
with a fixed word count: documents are ranked by their random odds divided by their inclusion odds
and selected in that order (Rosén, "On sampling with probability proportional to size", 1997).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    map_from_arrays,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from blockgauge.llm.rows import get_unused_column_name, drop_conflicting_columns
from blockgauge.llm.tables import read_documents
from blockgauge.llm.words import word_count
from blockgauge.operators.joins import join_many_to_one
from blockgauge.operators.ordered import add_row_numbers, add_running_totals
from blockgauge.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

OUTPUT_COLUMNS = ["size", "source_size", "target", "inclusion", "copies", "taken"]


def mix_sources(
    docs: DataFrame,
    weights: Weights = (3, 1, 2),
    budget: float = 1.5,
    max_copies: int = 2,
    size: str | None = None,
    preference: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document in a mix of ``budget`` times the total corpus size.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list that is
    cycled over the sources in code-point order, nulls last. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed by weight. Document size is the word
    count of ``text``, or the ``size`` column if given. Within a source, the probability of an extra
    copy increases with the ``preference`` column, which defaults to the logarithm of the size.

    Adds ``size``, ``source_size``, the source's ``target``, ``inclusion`` (that probability),
    ``copies`` and ``taken`` (the total size of those copies). Each source's sampled size is within
    half a document of its target, and the result is deterministic.

    A null source is treated as its own source. A null or empty text has size 0 and is never
    selected, and long texts are never split. A null or negative preference is treated as 0. The
    random draw depends on ``doc_id``, source and size, so rows that match on these, including
    duplicates, are sampled together and count as one large document for the bound above. A null id
    is treated like any other id. Other columns pass through unless they conflict with an output
    column. Empty input produces empty output.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    input_cols = ["doc_id", "source", size or "text", *filter(None, [preference])]
    docs = drop_conflicting_columns(docs, input_cols, OUTPUT_COLUMNS)
    key_col, unit_col, plan_col = (
        get_unused_column_name(docs, name) for name in ("key", "unit", "plan")
    )
    doc_size = greatest(col(size).cast("long"), lit(0)) if size else word_count("text")
    with_sizes = docs.withColumns({key_col: _source_key(), unit_col: doc_size})
    with_units = with_sizes.withColumn(
        unit_col, _build_sampling_unit(col(unit_col), preference, seed)
    )

    units = materialize(
        with_units.select(col(key_col).alias("key"), col(unit_col).alias("unit"))
    )
    sources = _build_source_plans(units, weights, budget, max_copies)
    n_sources = sources.count()
    plans = _add_rank_cutoffs(units, sources, n_sources).toDF(key_col, plan_col)

    unit, plan = col(unit_col), col(plan_col)
    is_sampled = zeroifnull((_rank(unit, plan) <= plan["cutoff"]).cast("long"))
    copies = when(unit["size"] > 0, plan["whole"] + is_sampled).otherwise(0)
    output_cols = {
        "size": unit["size"],
        "source_size": plan["source_size"],
        "target": plan["target"],
        "inclusion": _inclusion_probability(unit, plan),
        "copies": copies,
        "taken": copies * unit["size"],
    }
    with_plans = join_many_to_one(
        with_units, plans, [key_col], ["doc_id"], table_rows=n_sources
    )
    return with_plans.withColumns(output_cols).drop(key_col, unit_col, plan_col)


def explode_copies(mix: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return drop_conflicting_columns(mix, ["copies"], ["copy"]).withColumn(
        "copy", explode(copy_indices)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling results for a 150% word budget and source weights 3, 1 and 2."""
    docs = read_documents(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("words"))
    )
    return mix_sources(sizes, size="words").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts by code point, nulls last."""
    return coalesce(concat(lit("0"), col("source")), lit("1"))


def _build_sampling_unit(size: Column, preference: str | None, seed: int) -> Column:
    """Build a struct of a document's size, preference and uniform random draw."""
    score = (
        nanvl(col(preference).cast("double"), lit(0.0)) if preference else log1p(size)
    )
    hash_bits = shiftrightunsigned(xxhash64("doc_id", "source", size, lit(seed)), 12)
    return struct(
        size.alias("size"),
        greatest(score, lit(0.0)).alias("preference"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
    )


def _build_source_plans(
    units: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target size, number of whole copies and inclusion probability slope."""
    # Sum as decimal so that the result does not depend on row order.
    preference_sum = F.sum(
        expr("cast(unit.size * unit.preference AS decimal(28, 8))")
    ).cast("double")
    sources = units.groupBy("key").agg(
        F.sum("unit.size").alias("source_size"),
        try_divide(preference_sum, F.sum("unit.size")).alias("mean"),
        F.max("unit.preference").alias("top"),
    )
    weighted = materialize(_assign_source_weights(materialize(sources), weights))
    size_per_weight = _solve_size_per_weight(weighted, budget, max_copies)
    target = least(
        col("source_size") * float(max_copies), col("weight") * size_per_weight
    )
    rate = zeroifnull(try_divide(target, "source_size"))
    fraction = rate - floor(rate)
    mean = col("mean")
    # Inclusion probability is proportional to preference, with the slope capped so it never exceeds 1.
    max_slope = try_divide(1 - fraction, greatest(col("top") - mean, lit(0.0)))
    plan = struct(
        "source_size",
        "mean",
        target.alias("target"),
        floor(rate).alias("whole"),
        fraction.alias("share"),
        zeroifnull(least(try_divide(fraction, mean), max_slope)).alias("slope"),
    )
    return weighted.select("key", plan.alias("plan"))


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    weight_array = lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        keys = lit(["1" if source is None else f"0{source}" for source in weights])
        weight = try_element_at(map_from_arrays(keys, weight_array), "key")
        return sources.withColumn("weight", zeroifnull(weight))
    numbered = add_row_numbers(sources, [], ["key"], "number")
    return numbered.withColumn(
        "weight", weight_array[(col("number") - 1) % len(values)]
    )


def _solve_size_per_weight(sources: DataFrame, budget: float, max_copies: int) -> float:
    """Solve for the size per unit of weight at which the capped targets sum to the budget.

    Sources reach their cap in order of size / weight. Each possible number of capped sources gives
    a lower bound on the solution and the correct number gives it exactly, so take the maximum.
    """
    total_target = budget * (sources.select(F.sum("source_size")).first()[0] or 0)
    active_sources = sources.filter("weight > 0").withColumn(
        "fill", expr("source_size / weight")
    )
    running_totals = add_running_totals(
        active_sources, [], ["fill", "key"], ["source_size", "weight"]
    )
    remaining = total_target - max_copies * col("source_size_before")
    size_per_weight = F.max(
        try_divide(remaining, col("weight_total") - col("weight_before"))
    )
    return running_totals.select(size_per_weight).first()[0] or 0.0


def _inclusion_probability(unit: Column, plan: Column) -> Column:
    """Return the extra-copy probability. Its size-weighted sum is the target minus whole copies."""
    prob = plan["share"] + plan["slope"] * zeroifnull(unit["preference"] - plan["mean"])
    return least(greatest(prob, lit(0.0)), lit(1.0))


def _rank(unit: Column, plan: Column) -> Column:
    """Return random odds / inclusion odds. Zero-probability documents sort last, in random order."""
    prob = least(
        greatest(_inclusion_probability(unit, plan), lit(1e-15)), lit(1 - 1e-15)
    )
    return unit["draw"] / (1 - unit["draw"]) * (1 - prob) / prob


def _add_rank_cutoffs(
    units: DataFrame, sources: DataFrame, n_sources: int
) -> DataFrame:
    """Add the highest sampled rank to each plan. Large sources are spread across many tasks."""
    unit, plan = col("unit"), col("plan")
    with_plans = join_many_to_one(
        units, sources, ["key"], ["unit"], table_rows=n_sources
    )
    ranked = with_plans.filter("unit.size > 0 AND plan.share > 0").select(
        "key",
        "unit.size",
        _rank(unit, plan).alias("rank"),
        (plan["share"] * plan["source_size"]).alias("wanted"),
    )
    # Tied rows are sampled together, so each task can pre-aggregate them before the shuffle.
    size_by_rank = ranked.groupBy("key", "rank", "wanted").agg(
        F.sum("size").alias("size")
    )
    running_totals = add_running_totals(size_by_rank, ["key"], ["rank"], ["size"])
    cutoffs = (
        running_totals.filter("size_before + size / 2 <= wanted")
        .groupBy("key")
        .max("rank")
    )
    with_cutoffs = sources.join(cutoffs.toDF("key", "cutoff"), "key", "left")
    return materialize(
        with_cutoffs.select("key", plan.withField("cutoff", col("cutoff")))
    )
