"""Tests for sampling sources to match a target data mixture."""

import random
import re
from collections import Counter

import pytest

from riskloom.llm import queries
from riskloom.llm.mixing import (
    WORD,
    MixSettings,
    count_copies,
    mix_documents,
    named_weights,
    round_robin_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_input_columns,
    make_edge_case_documents,
)
from tests.support import values


def reference_mixture_targets(
    sizes: dict[str, int], weights: dict[str, int]
) -> dict[str, float]:
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= over_cap


def test_sampled_sizes_approximate_iteratively_redistributed_targets(
    spark, sample_folder, sample_documents
):
    sizes, sampled_sizes = Counter(), Counter()
    for document in sample_documents:
        sizes[document.source] += len(re.findall(WORD, document.text))
    targets = reference_mixture_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    )

    mix_rows = queries.source_mix(spark, sample_folder).collect()
    assert len(mix_rows) == len(sample_documents)
    for row in mix_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies - row.target // row.source_size in (0, 1)
            and row.taken <= 2 * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_sample_has_fixed_size_and_size_weighted_probabilities(spark):
    # The largest document is always sampled; the others have an inclusion probability of 10% per word.
    sizes = [1] * 2_000 + [5] * 1_000 + [2] * 2_350 + [2_300]
    rows = [(doc_id, "w " * size, None, "web") for doc_id, size in enumerate(sizes)]
    settings = MixSettings(
        share=(200 + 2_500 + 940 + 2_300) / sum(sizes), size_power=1.0, draws=1
    )
    sampled_rows = (
        count_copies(make_documents(spark, rows), round_robin_weights([1]), settings)
        .filter("copies = 1")
        .collect()
    )

    assert len(sampled_rows) == 200 + 500 + 470 + 1
    assert Counter(row.size for row in sampled_rows) == pytest.approx(
        {1: 200, 5: 500, 2: 470, 2_300: 1}, rel=0.2
    )


def test_mix_is_independent_of_partitioning_and_skew_handling(spark, cluster_like):
    rng = random.Random(1)
    rows = [
        (
            n,
            "w " * rng.randrange(40),
            None,
            rng.choice(["hot", "hot", "", "é", "Z", None]),
        )
        for n in range(300)
    ]
    weights = round_robin_weights(queries.SOURCE_WEIGHTS)
    copy_counts = count_copies(make_documents(spark, rows), weights).collect()
    mixed_df = mix_documents(make_documents(cluster_like, rows[::-1]), weights)

    assert sorted(values(mixed_df, "doc_id", "copy")) == sorted(
        (r.doc_id, n) for r in copy_counts for n in range(r.copies)
    )
    sizes = {row.source: row.source_size for row in copy_counts}
    expected = reference_mixture_targets(
        sizes, {"": 3, "Z": 1, "hot": 2, "é": 3, None: 1}
    )
    assert {row.source: row.target for row in copy_counts} == pytest.approx(expected)


def test_excludes_unweighted_sources_and_caps_upsampling(spark):
    rows = [
        (1, "a b", None, "books"),
        (2, "a b c d e f", None, "spam"),
        (3, "", None, "blank"),
        (4, "a", None, None),
    ]
    copy_counts_df = count_copies(
        make_documents(spark, rows), named_weights({"books": 1, "blank": 5})
    )
    assert values(copy_counts_df, "doc_id", "target", "copies") == [
        (1, 4.0, 2),
        (2, 0.0, 0),
        (3, 0.0, 0),
        (4, 0.0, 0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    mixed_df = mix_documents(
        make_edge_case_documents(spark),
        round_robin_weights([1]),
        MixSettings(share=2.0),
    )
    assert Counter(values(mixed_df, "doc_id", "text")) == Counter(
        EDGE_CASE_ROWS * 2
    ) and preserves_input_columns(mixed_df)
    assert count_copies(make_documents(spark, []), round_robin_weights([1])).isEmpty()
