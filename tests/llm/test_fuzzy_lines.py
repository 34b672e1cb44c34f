"""Tests for fuzzy line deduplication, checked against brute-force reference implementations."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import fuzzy_lines, line_grams
from riskloom.llm.edit_distance import (
    PackedStrings,
    are_similar,
    edit_distance,
    similar_pair_mask,
)
from riskloom.llm.fuzzy_lines import remove_repeated_lines
from riskloom.llm.line_blocks import plan_block_pairs
from riskloom.llm.line_grams import (
    BANDS_PER_PASS,
    neighbouring_pairs,
    overlapping_pairs,
    build_line_signatures,
)
from riskloom.scratch import new_scratch_path, scratch_scope
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_input_columns,
    make_edge_case_documents,
    generate_text,
    reference_connected_components,
)
from tests.support import values


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@given(
    st.text("abé", max_size=70),
    st.text("abé", max_size=12),
    st.text("abé", min_size=20, max_size=70),
)
def test_edit_distance_matches_reference(head, inserted, tail):
    left = head + tail
    right = head[3:] + inserted + tail[2:]
    assert edit_distance(head, tail) == reference_edit_distance(head, tail)
    assert are_similar(left, right, 0.875) == (
        8 * reference_edit_distance(left, right) <= max(len(left), len(right))
    )


@given(
    st.lists(st.text("a 🙂", max_size=40), min_size=1, max_size=6),
    st.text("ab 🙂", max_size=40),
)
def test_packed_string_distances_match_reference(strings, text):
    assert PackedStrings(strings).distances(text).tolist() == [
        reference_edit_distance(string, text) for string in strings
    ]


def generate_edited_pairs(
    letters: str, lengths: list[int]
) -> tuple[list[str], np.ndarray]:
    # The strings and their typos are synthetic.
    rng, texts = random.Random(2), []
    for length in lengths * 70:
        line = edited = "".join(rng.choices(letters, k=length))
        for _ in range(rng.randint(0, 1 + length // 2)):
            pos = rng.randint(0, len(edited))
            edited = (
                edited[:pos]
                + rng.choice(letters) * rng.randint(0, 1)
                + edited[pos + rng.randint(0, 1) :]
            )
        texts += rng.sample([line, edited], 2)
    return texts, np.arange(len(texts)).reshape(-1, 2).T


@pytest.mark.parametrize(
    "letters", ["ab é🙂", "".join(map(chr, range(0x4E00, 0x5200)))], ids=["few", "many"]
)
def test_similar_pair_mask_matches_pairwise_edit_distances(letters):
    texts, pairs = generate_edited_pairs(
        letters, [0, 1, 5, 63, 64, 65, 128, 300, 1_100]
    )
    edits = [
        (edit_distance(left, right), max(len(left), len(right)))
        for left, right in zip(texts[::2], texts[1::2])
    ]
    for fifths in 0, 1, 2, 5:
        expected = [5 * distance <= fifths * length for distance, length in edits]
        assert (
            similar_pair_mask(pa.array(texts), pairs, 1 - fifths / 5).tolist()
            == expected
        )
    assert similar_pair_mask(pa.array(texts), pairs[:, :0], 0.8).tolist() == []
    assert similar_pair_mask(pa.array([""]), pairs * 0, 0.8).all()


def test_large_batch_of_typical_lines_avoids_per_pair_fallback(monkeypatch):
    texts, pairs = generate_edited_pairs("abcdefgh ", [220])
    expected = [
        are_similar(left, right, 0.8) for left, right in zip(texts[::2], texts[1::2])
    ]
    monkeypatch.delattr("riskloom.llm.edit_distance.are_similar")
    assert similar_pair_mask(pa.array(texts), pairs, 0.8).tolist() == expected


def test_keeps_first_occurrence_unchanged(spark):
    notice = generate_text(1, 600)
    rows = [
        (2, f"ALL rights   reserved\r\n\nsecond body\n---\n{notice} 2025"),
        (1, f"first body\nAll rights reserved.\n---\n{notice} 2024\nFirst body!"),
        (3, "all rights reserved"),
        (None, "second body\nno id"),
    ]
    assert values(
        remove_repeated_lines(make_documents(spark, rows)),
        "doc_id",
        "text",
        "lines_removed",
    ) == [
        (1, f"first body\nAll rights reserved.\n---\n{notice} 2024", 1),
        (2, "\nsecond body\n---", 2),
        (3, "", 1),
        (None, "no id", 1),
    ]


def test_deduplicates_short_lines_differing_by_date_but_keeps_numeric_lines(spark):
    rows = [
        (
            day,
            f"This page was last updated on {day} March 2024\n{day} {day**2} {day**3}",
        )
        for day in range(1, 32)
    ]
    deduped_rows = (
        remove_repeated_lines(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduped_rows] == [
        rows[0][1],
        *(text.partition("\n")[2] for _, text in rows[1:]),
    ]


def test_duplicate_groups_match_brute_force(cluster_like):
    rng, lines = random.Random(8), []
    for seed in range(4):
        words = generate_text(seed, 60).split()
        # Permutations of the same words share a fingerprint but are not duplicates.
        for base in rng.sample(words, len(words)), words:
            lines += [
                " ".join(
                    word if rng.random() > 0.015 else generate_text(n, 1)
                    for word in base
                )
                for n in range(25)
            ]

    def is_near_duplicate(left: int, right: int) -> bool:
        return 5 * edit_distance(lines[left], lines[right]) <= max(
            len(lines[left]), len(lines[right])
        )

    representatives = sorted(
        set(
            reference_connected_components(
                range(len(lines)), is_near_duplicate
            ).values()
        )
    )
    assert 8 <= len(representatives) < len(set(lines))
    corpus_df = make_documents(
        cluster_like,
        [(i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)],
    )
    deduped_rows = remove_repeated_lines(corpus_df).orderBy("doc_id").collect()
    assert [line for row in deduped_rows for line in row.text.splitlines()] == [
        lines[i] for i in representatives
    ]


def test_removes_edited_lines_based_only_on_edit_similarity(cluster_like):
    # The lines and their typos are synthetic.
    rng, pairs = random.Random(5), []
    for seed, num_words in enumerate([2, 4, 8, 12, 20, 31, 45, 80, 200] * 6):
        words = generate_text(seed, num_words).split()
        line = " ".join(words)
        for i in rng.sample(range(num_words), 1 + num_words * (seed % 4) // 12):
            words[i] = generate_text(1_000 + seed + i, 1)
        pairs.append((line, " ".join(words)))
        line = generate_text(500 + seed, num_words)
        pairs.append(
            (
                line,
                "".join(
                    "z" if rng.random() < 0.08 else character for character in line
                ),
            )
        )
    dissimilar = [
        edited
        for line, edited in pairs
        if 5 * edit_distance(line, edited) > max(len(line), len(edited))
    ]
    assert 5 < len(dissimilar) < len(pairs) // 3

    originals, copies = ("\n".join(side) for side in zip(*pairs))
    deduped_df = remove_repeated_lines(
        make_documents(cluster_like, [(1, originals), (2, copies)])
    )
    assert sorted(values(deduped_df, "doc_id", "text")) == [
        (1, originals),
        (2, "\n".join(dissimilar)),
    ]


def test_candidate_pair_count_is_linear_in_line_variants(spark):
    rows = [(n, f"{generate_text(1, 20)} {generate_text(n, 1)}") for n in range(500)]
    signatures_df = build_line_signatures(
        spark.createDataFrame(rows, "place long, text string"), lambda texts: texts, 0.8
    )
    components_df = spark.range(1, len(rows)).selectExpr(
        "id AS node", "1L AS component"
    )
    assert (
        len(rows)
        <= neighbouring_pairs(signatures_df, components_df.limit(0), 0.8).count()
        <= BANDS_PER_PASS * len(rows)
    )
    assert overlapping_pairs(signatures_df, components_df, 0.8).count() == len(rows) - 1


@pytest.mark.parametrize("block_lines", [40, 512])
def test_groups_lines_with_shared_prefix_without_materialising_all_pairs(
    spark, monkeypatch, block_lines
):
    lines = [
        f"{generate_text(1, 21)} {generate_text(10 + n // 2, 5)} {generate_text(500 + n, 5)}"
        for n in range(240)
    ]
    pair_counts = []
    original_similar_pairs = fuzzy_lines._similar_pairs

    def similar_pairs_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar_pairs(pairs_df, *args)

    def is_near_duplicate(left: int, right: int) -> bool:
        return 5 * edit_distance(lines[left], lines[right]) <= max(
            len(lines[left]), len(lines[right])
        )

    monkeypatch.setattr(fuzzy_lines, "_similar_pairs", similar_pairs_spy)
    monkeypatch.setattr("riskloom.llm.line_crowds.BLOCK_LINES", block_lines)
    representatives = sorted(
        set(
            reference_connected_components(
                range(len(lines)), is_near_duplicate
            ).values()
        )
    )
    assert 20 < len(representatives) < len(lines) - 20
    deduped_df = remove_repeated_lines(make_documents(spark, list(enumerate(lines))))
    assert (
        sorted(row.doc_id for row in deduped_df.collect() if row.text)
        == representatives
    )
    assert max(pair_counts) <= BANDS_PER_PASS * len(lines)


def test_searches_every_band_with_shuffle_per_pass_bounded_by_text_size(
    spark, monkeypatch
):
    rows = [
        (n, f"{generate_text(n // 2, 70)} {generate_text(100 + n, 1)}"[-480:])
        for n in range(20)
    ]
    signatures_df = build_line_signatures(
        spark.createDataFrame(rows, "place long, text string").coalesce(1),
        lambda texts: texts,
        0.8,
    )
    bands_by_pass = []
    original_search = line_grams._search

    def search_spy(lines_df, num_lines, bands, *args, **kwargs):
        bands_by_pass.append(bands)
        return original_search(lines_df, num_lines, bands, *args, **kwargs)

    monkeypatch.setattr(line_grams, "_search", search_spy)
    monkeypatch.setattr(line_grams, "TASK_ENTRIES", 10)
    pairs_df = overlapping_pairs(
        signatures_df, spark.createDataFrame([], "node long, component long"), 0.8
    )

    assert sorted(
        values(pairs_df.selectExpr("least(one, other)", "greatest(one, other)"))
    ) == [(n, n + 1) for n in range(0, 20, 2)]
    assert [band for bands in bands_by_pass for band in bands] == list(
        range(line_grams.BANDS)
    )
    lengths = [length for (length,) in values(signatures_df, "length")]
    assert max(map(len, bands_by_pass)) * len(
        lengths
    ) * line_grams.ENTRY_DTYPE.itemsize <= sum(lengths)


def test_search_passes_read_lines_in_blocks_and_find_expected_candidate_pairs(
    spark, monkeypatch
):
    rows = [
        (n, f"{generate_text(n % 3, 22)} {generate_text(100 + n, 70)}"[: 330 + n])
        for n in range(150)
    ]
    signatures_df = build_line_signatures(
        spark.createDataFrame(rows, "place long, text string").coalesce(1),
        lambda texts: texts,
        0.8,
    )
    bins = np.array(
        [list(row.signature) for row in signatures_df.orderBy("place").collect()]
    )
    left, right = np.triu_indices(len(rows), 1)
    band_match = (
        (bins[left] == bins[right])[:, line_grams._BAND_BINS].all(axis=2).any(axis=1)
    )
    overlap_ok = (bins[left] % 16 != bins[right] % 16).mean(axis=1) <= (
        1 - line_grams.CHANCE_OVERLAP
    ) * 15 / 16
    length_ok = 5 * (330 + left) >= 4 * (330 + right)
    assert (
        (band_match & overlap_ok & length_ok).any()
        and (band_match & ~overlap_ok & length_ok).any()
        and (~band_match & overlap_ok & length_ok).any()
    )
    input_row_counts = []
    original_search = line_grams._search

    def search_spy(lines_df, *args, **kwargs):
        input_row_counts.append(lines_df.count())
        return original_search(lines_df, *args, **kwargs)

    monkeypatch.setattr(line_grams, "_search", search_spy)
    monkeypatch.setattr(line_grams, "TASK_ENTRIES", 140)
    pairs_df = overlapping_pairs(
        signatures_df, spark.createDataFrame([], "node long, component long"), 0.8
    )

    actual = sorted(
        values(pairs_df.selectExpr("least(one, other)", "greatest(one, other)"))
    )
    assert actual == list(
        zip(
            left[band_match & overlap_ok & length_ok],
            right[band_match & overlap_ok & length_ok],
        )
    )
    assert input_row_counts == [1] * 10


def test_finds_all_pairs_with_multiple_batches_per_task(spark, monkeypatch):
    num_lines = 30 * spark.sparkContext.defaultParallelism
    lines_df = spark.createDataFrame(
        [(n, generate_text(n // 2, 90)[:400]) for n in range(num_lines)],
        "place long, text string",
    )
    grouped_df = build_line_signatures(lines_df, lambda texts: texts, 0.8).drop(
        "number"
    )
    grouped_df = grouped_df.withColumns(
        {"number": grouped_df["place"], "group": grouped_df["place"]}
    )
    monkeypatch.setattr(line_grams, "TASK_ENTRIES", 10)
    monkeypatch.setattr(line_grams, "stored", lambda df: df)
    pairs_df = line_grams._search(
        grouped_df, num_lines, range(1), 0.8, next_only=False, crowds=False
    )

    assert sorted(values(pairs_df, "other", "one")) == [
        (n, n + 1) for n in range(0, num_lines, 2)
    ]
    assert pairs_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@given(st.lists(st.text("aZ7 .'_-\t\xa0éİ²漢🙂", max_size=30), min_size=1, max_size=6))
def test_normalises_ascii_and_non_ascii_lines_consistently(lines):
    def normalise_with_suffix(suffix: str) -> list[str]:
        suffixed_lines = [line.replace(" ", f"{suffix} ") + suffix for line in lines]
        return fuzzy_lines.tokenize_lines(pa.array(suffixed_lines)).joined().to_pylist()

    assert normalise_with_suffix("") == normalise_with_suffix("…")


@given(
    st.lists(
        st.none() | st.text() | st.text("aZ7 .-\0\1\t\n\r\xa0éİΣ²漢⺀ก🙂"), max_size=6
    )
)
def test_lookup_table_normalisation_matches_tokenization(lines):
    texts = pa.array(lines, pa.string())
    assert (
        fuzzy_lines._normalise_lines(texts).to_pylist()
        == fuzzy_lines.tokenize_lines(texts).joined().to_pylist()
    )


def test_normalisation_skips_word_splitting_for_cached_characters(monkeypatch):
    fuzzy_lines._normalise_lines(pa.array(["Été, 漢字 1!"]))
    monkeypatch.delattr(fuzzy_lines, "split_words")
    lines = pa.array([" 1,1  Été漢字 ", "!"] * 20_000)
    assert (
        fuzzy_lines._normalise_lines(lines).to_pylist() == ["11 été 漢 字", ""] * 20_000
    )


def test_scratch_directory_retains_only_removal_list(spark):
    with scratch_scope(spark):
        deduped_df = remove_repeated_lines(
            make_documents(spark, [(1, "same line"), (2, "same line\nanother")])
        )
        assert (
            len(
                list(
                    Path(
                        urlparse(new_scratch_path(spark, "unused")).path
                    ).parent.iterdir()
                )
            )
            == 1
        )
        assert values(deduped_df, "text") == [("another",), ("same line",)]


@pytest.mark.parametrize("block_characters", [150, 1 << 16])
def test_word_permutation_groups_match_brute_force(cluster_like, block_characters):
    rng = random.Random(3)
    words = generate_text(3, 7).split()
    lines = [" ".join(rng.sample(words, len(words))) for _ in range(300)]

    def is_near_duplicate(left: int, right: int) -> bool:
        return 5 * edit_distance(lines[left], lines[right]) <= len(lines[left])

    representatives = sorted(
        set(
            reference_connected_components(
                range(len(lines)), is_near_duplicate
            ).values()
        )
    )
    assert 20 < len(representatives) < len(set(lines)) - 20
    deduped_df = remove_repeated_lines(
        make_documents(cluster_like, list(enumerate(lines))),
        block_characters=block_characters,
    )
    assert (
        sorted(row.doc_id for row in deduped_df.collect() if row.text)
        == representatives
    )


def test_large_component_is_compared_only_with_lines_outside_it(spark):
    rows = [*[(7, 1, 50)] * 2_000, (7, 2, 50), (8, 3, 50), (9, 3, 50)]
    lines_df = spark.createDataFrame(
        rows, "fingerprint long, group long, characters int"
    )
    neighbours_df = spark.createDataFrame(
        [(7, 7), (8, 9), (9, 8)], "one long, other long"
    )
    block_pairs_df, _ = plan_block_pairs(
        lines_df, neighbours_df, block_characters=1_000
    )
    assert block_pairs_df.count() == 2_000 * 50 // 1_000


def test_handles_edge_case_rows_and_empty_input(spark):
    deduped_df = remove_repeated_lines(make_edge_case_documents(spark))
    assert sorted(values(deduped_df, "doc_id", "text"), key=str) == sorted(
        EDGE_CASE_ROWS, key=str
    )
    assert (
        preserves_input_columns(deduped_df)
        and remove_repeated_lines(make_documents(spark, [])).isEmpty()
    )
