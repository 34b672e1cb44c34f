"""Mix sources to target weights using Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997).

Each source is assigned a target word count and is repeated for as many full epochs as fit in that target. The
remainder is filled by a fixed-size sample: documents are ranked by their random odds divided by their inclusion odds,
and those with the lowest values get one extra copy. The sampling plan has only one row per source, so document text is
never shuffled.

Null or empty texts have size 0 and appear only in full epochs. A null source is treated as a separate source. Rows with
the same id and text get the same random number and copy count, and are not deduplicated. Empty input produces an empty
mix. Results are independent of row order and partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import (
    let,
    join_lookup_struct,
    unused_column_name,
    spread_join,
    stored,
    with_struct_fields,
    with_exclusive_prefix_sums,
)

WORD = r"[^\x20\x09-\x0D]+"
RANK_BINS = 256

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a `weight` column to a DataFrame with one row per source, identified by `key.source`."""


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for a source mix.

    `share`: size of the mix relative to the corpus.
    `max_epochs`: maximum number of passes over a source.
    `size_power`: inclusion probabilities are proportional to size raised to this power; 0 makes them uniform.
    `draws`: number of fixed-size samples to draw. The one whose word count is closest to the target is kept.
    """

    share: float = 1.5
    max_epochs: float = 2.0
    size_power: float = 0.5
    draws: int = 32
    seed: int = 0


def round_robin_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign the weights in `pattern` round-robin to sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_exclusive_prefix_sums(sources, [], ["key"], place=F.lit(1))
        weight = F.lit([float(value) for value in pattern])[
            (F.col("place") % len(pattern)).cast("int")
        ]
        return indexed.withColumn("weight", weight).drop("place")

    return assign_weights


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Look up weights by source name. Unlisted sources and the null source get `default_weight`."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(value) for value in weights.values()])
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("key.source")], F.lit(default_weight))
    )


def count_copies(
    documents: DataFrame,
    weight_fn: WeightFunction,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, source `target` and number of `copies` in the mix."""
    doc_sizes = _measure_documents(documents)
    with_plan = spread_join(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weight_fn, settings),
        ["key"],
        "ticket",
    )
    copies = _copy_count(
        F.col("size"),
        F.col("ticket"),
        F.struct("whole", "scale", "draw", "cut"),
        settings,
    )
    return with_plan.select(
        "doc_id", "key.source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_documents(
    documents: DataFrame,
    weight_fn: WeightFunction,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return the mixed corpus: one row per copy, with all input columns and a zero-based `copy` index."""
    with_plan, plan_col = join_lookup_struct(
        documents,
        _source_key(),
        _build_sampling_plan(_measure_documents(documents), weight_fn, settings),
        _document_hash(),
    )
    copies = let(
        _word_count(),
        lambda size: _copy_count(size, _document_hash(), F.col(plan_col), settings),
    )
    copy_col = unused_column_name(with_plan)
    exploded = with_plan.withColumn(
        copy_col,
        F.explode(
            F.transform(F.array_repeat(F.lit(0), copies), lambda _, index: index)
        ),
    )
    return with_struct_fields(exploded, F.struct(F.col(copy_col).alias("copy"))).drop(
        plan_col, copy_col
    )


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _source_key() -> Column:
    return F.struct(F.col("source").isNull().alias("unnamed"), "source")


def _measure_documents(documents: DataFrame) -> DataFrame:
    columns = (
        _source_key().alias("key"),
        _word_count().alias("size"),
        _document_hash().alias("ticket"),
    )
    return stored(documents.select("doc_id", *columns))


def _inclusion_probability(
    size: Column, scale: Column, settings: MixSettings
) -> Column:
    return F.when(
        size > 0, F.least(scale * size**settings.size_power, F.lit(1.0))
    ).otherwise(0.0)


def _rank_value(
    inclusion_prob: Column, doc_hash: Column, draw: Column, settings: MixSettings
) -> Column:
    """Return Q / (1 + Q), where Q = random odds / inclusion odds. Sorts like Q and is 0 at inclusion probability 1."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(doc_hash, draw, F.lit(settings.seed)), 12) + 0.5
    ) / 2**52
    q_numerator = uniform * (1 - inclusion_prob)
    q_denominator = inclusion_prob * (1 - uniform)
    return q_numerator / (q_numerator + q_denominator)


def _copy_count(
    size: Column, doc_hash: Column, plan: Column, settings: MixSettings
) -> Column:
    rank_value = _rank_value(
        _inclusion_probability(size, plan["scale"], settings),
        doc_hash,
        plan["draw"],
        settings,
    )
    return plan["whole"] + F.when(
        (size > 0) & (rank_value <= plan["cut"]), 1
    ).otherwise(0)


def _build_sampling_plan(
    doc_sizes: DataFrame, weight_fn: WeightFunction, settings: MixSettings
) -> DataFrame:
    """Compute each source's target, full epochs (`whole`), probability `scale`, best `draw` and rank cutoff (`cut`)."""
    size_counts = stored(
        doc_sizes.groupBy("key", "size").agg(
            F.count("*").alias("documents"), F.sum("size").alias("words")
        )
    )
    sources = weight_fn(
        size_counts.groupBy("key").agg(F.sum("words").alias("source_size"))
    )
    sampling_params = stored(
        _scale_inclusion_probabilities(
            size_counts, _allocate_targets(sources, settings), settings
        )
    )
    return stored(
        sampling_params.join(
            _find_rank_cutoffs(doc_sizes, sampling_params, settings), "key", "left"
        )
    )


def _allocate_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's limit (water-filling).

    Each target is min(limit, level * weight). With sources sorted by saturation point, the level is the maximum
    obtained by capping a prefix of the sources and splitting the remaining budget among the rest.
    """
    limit = F.col("source_size") * float(settings.max_epochs)
    sources = stored(sources)
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted = sources.filter(F.col("weight") > 0).withColumn(
        "full_at", limit / F.col("weight")
    )
    cumulative = with_exclusive_prefix_sums(
        weighted, [], ["full_at", "key"], used=limit, used_weight=F.col("weight")
    )
    remaining_words = F.lit(total_words) * settings.share - F.col("used")
    (level,) = cumulative.agg(
        F.max(F.try_divide(remaining_words, F.lit(total_weight) - F.col("used_weight")))
    ).first()
    return sources.select(
        "key",
        "source_size",
        F.least(limit, F.col("weight") * (level or 0.0)).alias("target"),
    )


def _scale_inclusion_probabilities(
    size_counts: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Scale inclusion probabilities so the expected sample word count equals the remainder (`rest`) after full epochs.

    The largest documents may be capped at probability 1, which raises the scale for the others. Each window partition
    has one row per distinct document size in a source, so at most sqrt(2 * source word count) rows.
    """
    full_epochs = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    targets = targets.withColumns(
        {
            "whole": full_epochs,
            "rest": F.col("target") - full_epochs * F.col("source_size"),
        }
    )
    source_window = Window.partitionBy("key")
    cumulative_window = source_window.orderBy("size")
    weighted_words = F.when(
        F.col("size") > 0, F.col("words") * F.col("size") ** settings.size_power
    )
    capped_words = F.col("source_size") - F.sum("words").over(cumulative_window)
    scaled = (
        size_counts.join(targets, "key")
        .withColumn(
            "scale",
            F.try_divide(
                F.col("rest") - capped_words,
                F.sum(weighted_words).over(cumulative_window),
            ),
        )
        .withColumn("scale", F.coalesce(F.max("scale").over(source_window), F.lit(0.0)))
    )
    expected_count = F.sum(
        F.col("documents")
        * _inclusion_probability(F.col("size"), F.col("scale"), settings)
    )
    return scaled.groupBy(*targets.columns, "scale").agg(
        F.round(expected_count).cast("long").alias("sample_size")
    )


def _find_rank_cutoffs(
    doc_sizes: DataFrame, sampling_params: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each sampled source's best `draw` and the rank value of the last document in that sample (`cut`).

    A histogram of rank values, pre-aggregated before the shuffle, estimates each draw's word count and locates the bin
    containing its cutoff. Only the cutoff bin of the best draw is sorted.
    """
    sampling_params = sampling_params.filter(F.col("sample_size") > 0)
    inclusion_prob = _inclusion_probability(F.col("size"), F.col("scale"), settings)

    def rank_documents(draws: DataFrame) -> DataFrame:
        joined = spread_join(
            doc_sizes.filter(F.col("size") > 0), draws, ["key"], "ticket"
        )
        rank_value = _rank_value(
            inclusion_prob, F.col("ticket"), F.col("draw"), settings
        )
        return joined.withColumn("cut", rank_value).withColumn(
            "bin", F.floor(F.col("cut") * RANK_BINS)
        )

    draws = sampling_params.select(
        "key",
        "scale",
        F.explode(F.sequence(F.lit(1), F.lit(settings.draws))).alias("draw"),
    )
    histogram = (
        rank_documents(draws)
        .groupBy("key", "draw", "bin")
        .agg(F.count("*").alias("held"), F.sum("size").alias("words"))
    )
    cumulative_window = Window.partitionBy("key", "draw").orderBy("bin")
    excess = F.sum("held").over(cumulative_window) - F.col("sample_size")
    target_error = F.abs(
        F.sum("words").over(cumulative_window)
        - F.col("words") * excess / F.col("held")
        - F.col("rest")
    )
    cutoff_bins = (
        histogram.join(sampling_params, "key")
        .withColumns({"wanted": F.col("held") - excess, "miss": target_error})
        .filter(F.col("wanted").between(1, F.col("held")))
    )
    draw_summary = F.struct(
        "miss", "draw", "scale", "wanted", F.col("bin").alias("last_bin")
    )
    best_draws = stored(
        cutoff_bins.groupBy("key")
        .agg(F.min(draw_summary).alias("best"))
        .select("key", "best.*")
    )
    candidates = (
        rank_documents(best_draws)
        .filter(F.col("bin") == F.col("last_bin"))
        .select("key", "draw", "wanted", "cut")
    )
    ranked = with_exclusive_prefix_sums(candidates, ["key"], ["cut"], place=F.lit(1))
    return ranked.filter(F.col("place") + 1 == F.col("wanted")).select(
        "key", "draw", "cut"
    )
