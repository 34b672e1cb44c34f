"""Tests for SimHash fingerprints, the Hamming join and near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from riskloom.llm import queries
from riskloom.llm.components import find_connected_components
from riskloom.llm.hamming import (
    ALL_BITS,
    PigeonringFilter,
    find_near_fingerprint_pairs,
    split_bits,
)
from riskloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_input_columns,
    make_edge_case_documents,
    generate_text,
    reference_connected_components,
)
from tests.support import values


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@given(
    st.integers(0, 2**64 - 1),
    st.sets(st.integers(0, 63), min_size=1, max_size=8),
    st.integers(1, 6),
)
def test_pigeonring_filter_emits_only_near_pairs_exactly_once(
    fingerprint, flipped_bits, max_distance
):
    pair = np.array(
        [
            to_signed_int64(fingerprint),
            to_signed_int64(fingerprint ^ sum(1 << bit for bit in flipped_bits)),
        ]
    )
    for ring_filter in PigeonringFilter(max_distance, 1), PigeonringFilter(
        max_distance, max_distance
    ):
        segments = enumerate(split_bits(ALL_BITS, ring_filter.parts))
        pair_count = sum(
            pairs.shape[1]
            for start, fixed_mask in segments
            for pairs in ring_filter.pairs(pair, start, fixed_mask)
        )
        assert pair_count == (len(flipped_bits) <= max_distance)


def test_chain_distance_thresholds_scale_with_chain_length():
    assert [
        (mask % 2**64, threshold)
        for mask, threshold in PigeonringFilter(3, 3).chains(3)
    ] == [
        (0xFFFF_0000_0000_0000, 0),
        (0xFFFF_0000_0000_FFFF, 1),
        (0xFFFF_0000_FFFF_FFFF, 2),
    ]


def test_splitting_skewed_buckets_preserves_all_pairs(cluster_like):
    rng = random.Random(5)
    fingerprints = {
        to_signed_int64(
            ~sum(1 << bit for bit in rng.sample(range(16, 64), rng.randrange(7)))
        )
        for _ in range(200)
    }
    fingerprints_df = cluster_like.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = find_near_fingerprint_pairs(
        fingerprints_df, PigeonringFilter(3, 3), bucket_rows=55, task_rows=100
    ).collect()
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= 3
    }
    assert expected and set(map(frozenset, actual)) == expected


def test_connected_components_merge_across_edge_blocks(cluster_like):
    nodes = random.Random(2).sample(range(-200, 200), 120)
    edges = [
        (src, dst) for i, (src, dst) in enumerate(zip(nodes, nodes[1:]), 1) if i % 40
    ]
    components_df = find_connected_components(
        cluster_like.createDataFrame(edges, "one long, other long"), block_links=50
    )
    assert dict(components_df.collect()) == {
        node: min(nodes[i - i % 40 :][:40]) for i, node in enumerate(nodes)
    }


def test_groups_match_brute_force_on_sample_with_near_duplicates(
    spark, tmp_path, sample_documents
):
    rows = [(document.doc_id, document.text) for document in sample_documents]
    rows += [(-1 - doc_id, f"{text} one more") for doc_id, text in rows[:200]]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = reference_connected_components(
        fingerprints,
        lambda left, right: hamming_distance(fingerprints[left], fingerprints[right])
        <= 3,
    )
    assert any(
        fingerprints[doc_id] != fingerprints[group_id]
        for doc_id, group_id in groups.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(values(queries.simhash_groups(spark, str(tmp_path)))) == expected


def test_deduplication_keeps_one_document_from_skewed_group(cluster_like):
    text = generate_text(1, 4_000)
    rows = [(n, text if n % 2 else f"{text} {n}") for n in range(10, 70)] + [
        (n, generate_text(n, 50)) for n in range(2, 6)
    ]
    deduplicated_df = drop_near_duplicates(make_documents(cluster_like, rows))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 3, 4, 5, 10]


def test_handles_edge_case_rows_and_empty_input(spark):
    groups = find_near_duplicate_groups(make_edge_case_documents(spark)).collect()
    expected = [
        (
            doc_id,
            to_signed_int64(reference_simhash(text)),
            1 if doc_id in (2, 3) else doc_id,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(map(tuple, groups), key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert sorted(values(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        set(EDGE_CASE_ROWS) - set(EDGE_CASE_ROWS[1:3]), key=str
    )
    assert (
        preserves_input_columns(deduplicated_df)
        and find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
    )
