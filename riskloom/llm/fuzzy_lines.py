"""Remove exact and near-duplicate lines across a corpus.

Two distinct normalised lines are connected if their edit similarity is high. The closest variants are found with a
word-level SimHash and a join on pigeonhole blocks. Changing a single word moves most fingerprints beyond that join's
distance threshold, so all lines are then also matched on character n-grams. Only the first occurrence in each connected
component is kept. The `place` column holds a line's position: its document key and line number.
"""

from collections.abc import Iterator
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import find_connected_components
from riskloom.llm.edit_distance import similar_pair_mask
from riskloom.llm.hamming import (
    PigeonringFilter,
    majority_bits,
    find_near_fingerprint_pairs,
)
from riskloom.llm.line_blocks import find_edges_between_groups, plan_block_pairs
from riskloom.llm.line_crowds import find_hot_bucket_edges
from riskloom.llm.line_forms import CachedCharacterNormaliser
from riskloom.llm.line_grams import (
    neighbouring_pairs,
    overlapping_pairs,
    build_line_signatures,
)
from riskloom.llm.rows import (
    document_key,
    let,
    join_lookup_struct,
    bloom_prefilter,
    spread_join,
    stored,
    materialize_result,
)
from riskloom.llm.words import (
    Words,
    configure_arrow_batch_size,
    bounds_from_sizes,
    hash_words,
    offsets_within_segments,
    segment_ids,
    find_consecutive_duplicates,
    replace_matches,
    splitmix64,
    slice_batches,
    split_words,
    segment_sum,
)

DIGIT_RATIO_THRESHOLD = 0.2
LINE_KEY_COLUMNS = ["fingerprint", "line_hash"]
POSITION_COLUMNS = ["id", "digest", "line"]


def remove_repeated_lines(
    documents: DataFrame,
    max_distance: int = 3,
    min_similarity: float = 0.8,
    block_characters: int = 1 << 16,
) -> DataFrame:
    """Return every row with duplicate lines removed from `text` and counted in `lines_removed`.

    Lines are split on line feeds and compared ignoring case, punctuation and extra whitespace. The occurrence with the
    smallest `doc_id` (nulls last) and line number is kept verbatim. Lines without a letter or digit are always kept,
    so null and empty texts are unchanged. A text with all lines removed becomes empty. Rows with the same ID and text
    are treated as one document and get the same result. Empty input produces empty output.

    `block_characters` controls how many lines are verified together and does not affect the result. Similar lines whose
    fingerprints are within `max_distance` bits are always found; see `line_grams` for the recall on all others.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(document_key().alias("key"), "text")
    find_duplicates = partial(
        _find_repeated_lines, texts, max_distance, min_similarity, block_characters
    )
    duplicates = materialize_result(documents.sparkSession, find_duplicates)

    joined, lookup_col = join_lookup_struct(documents, document_key(), duplicates)
    lines_to_drop = F.col(lookup_col)["lines"]
    cleaned_text = F.when(lines_to_drop.isNull(), F.col("text")).otherwise(
        _drop_lines(F.col("text"), lines_to_drop)
    )
    removed_count = F.coalesce(F.array_size(lines_to_drop), F.lit(0))
    return joined.withColumns(
        {"text": cleaned_text, "lines_removed": removed_count}
    ).drop(lookup_col)


def tokenize_lines(lines: pa.Array) -> Words:
    """Split lines into lowercase alphanumeric words. In scripts written without spaces, each character is a word."""
    unspaced_pattern = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\xA0]"
    words = split_words(
        replace_matches(
            lines, unspaced_pattern, r" \0 ", cannot_match=pc.string_is_ascii(lines)
        )
    )
    vocabulary = pc.ascii_trim(pc.utf8_lower(words.distinct), punctuation)
    return words.rewritten(
        replace_matches(
            vocabulary, r"[^\pL\pM\pN]+", "", cannot_match=pc.ascii_is_alnum(vocabulary)
        )
    )


_NORMALISER = CachedCharacterNormaliser(lambda lines: tokenize_lines(lines).joined())


def hash_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's SimHash and an order-sensitive hash of its words, which together identify the normalised line.

    Each repeat of a word within a line is a separate feature. Otherwise frequent words would dominate the SimHash, and
    all long lines in a language would get similar fingerprints. In lines with few digits, all numbers map to the same
    feature, because one changed word, such as a date, would flip too many bits in a short line's fingerprint.
    """
    (non_alpha_ids,) = np.nonzero(
        ~pc.ascii_is_alpha(words.distinct).to_numpy(zero_copy_only=False)
    )
    non_alpha_words = words.distinct.take(non_alpha_ids)
    hashes = hash_words(words.distinct)[:, 0]
    digit_counts = np.zeros(len(hashes), np.int32)
    digit_counts[non_alpha_ids] = pc.count_substring_regex(non_alpha_words, r"\pN")
    masked_hashes = hash_words(
        pc.replace_substring_regex(non_alpha_words, r"\pN+", "0")
    )[:, 0]
    unique_hashes, hash_ids = np.unique(
        np.append(hashes, masked_hashes), return_inverse=True
    )
    original_ids = hash_ids[: len(hashes)]
    masked_ids = hash_ids[: len(hashes)].copy()
    masked_ids[non_alpha_ids] = hash_ids[len(hashes) :]

    line_ids = segment_ids(words.bounds)
    index = words.index.astype(np.int64)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    has_few_digits = segment_sum(
        digit_counts[index], words.bounds
    ) <= DIGIT_RATIO_THRESHOLD * segment_sum(lengths[index], words.bounds)
    positional_hashes = splitmix64(
        hashes[index] + offsets_within_segments(words.bounds).view(np.uint64)
    )
    sorted_keys = np.sort(
        line_ids << 32
        | np.where(has_few_digits[line_ids], masked_ids[index], original_ids[index])
    )
    features, (repeat_indices, repeat_ranks) = unique_hashes[
        sorted_keys & 0xFFFFFFFF
    ], find_consecutive_duplicates(sorted_keys)
    features[repeat_indices] += repeat_ranks.view(np.uint64)
    return majority_bits(splitmix64(features), words.bounds), segment_sum(
        positional_hashes, words.bounds
    ).view(np.int64)


def _find_repeated_lines(
    texts: DataFrame, max_distance: int, min_similarity: float, block_characters: int
) -> DataFrame:
    """Return, per document `key`, the line numbers (`lines`) that are exact or near duplicates of an earlier line."""
    schema = "id long, digest long, line int, fingerprint long, line_hash long"
    occurrences = stored(
        texts.select("key.*", "text").mapInArrow(_fingerprint_lines, schema)
    )
    occurrences = occurrences.select(
        *LINE_KEY_COLUMNS, F.struct(*POSITION_COLUMNS).alias("place")
    )
    lines = stored(
        occurrences.groupBy(*LINE_KEY_COLUMNS).agg(
            F.min("place").alias("first"), F.count("*").alias("uses")
        )
    )

    repeats = spread_join(
        occurrences, lines.filter(F.col("uses") > 1), LINE_KEY_COLUMNS, "place"
    )
    exact_duplicates = repeats.filter(F.col("place") != F.col("first")).select("place")
    cluster_by_simhash = partial(
        _cluster_similar_lines,
        texts,
        lines,
        max_distance,
        min_similarity,
        block_characters,
    )
    groups = _merge_groups_by_ngrams(
        texts,
        lines,
        materialize_result(texts.sparkSession, cluster_by_simhash),
        min_similarity,
    )
    near_duplicates = groups.filter(F.col("node") != F.col("component")).select(
        F.col("node").alias("place")
    )
    return (
        exact_duplicates.unionByName(near_duplicates)
        .groupBy(_extract_document_key("place"))
        .agg(F.collect_set("place.line").alias("lines"))
    )


def _fingerprint_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        bounds = bounds_from_sizes(lines.value_lengths().to_numpy())
        words = tokenize_lines(lines.flatten())
        positions = [
            *batch.select(["id", "digest"]).take(segment_ids(bounds)).columns,
            offsets_within_segments(bounds).astype(np.int32),
        ]
        yield pa.record_batch(
            [*positions, *hash_lines(words)], POSITION_COLUMNS + LINE_KEY_COLUMNS
        ).filter(np.diff(words.bounds) > 0)


def _extract_document_key(place: str) -> Column:
    return F.struct(f"{place}.id", f"{place}.digest").alias("key")


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")


def _cluster_similar_lines(
    texts: DataFrame,
    lines: DataFrame,
    max_distance: int,
    min_similarity: float,
    block_characters: int,
) -> DataFrame:
    """Cluster distinct lines into connected components, identifying each line by the position of its first occurrence.

    A first pass verifies a few pairs per line, which connects nearly all of its variants. Candidates still in different
    components are then compared in blocks. This gives exact components without an all-pairs comparison of large ones.
    """
    fingerprints = stored(
        lines.groupBy("fingerprint").agg(
            F.min("first").alias("lead"), F.count("*").alias("members")
        )
    )
    near_pairs = stored(
        find_near_fingerprint_pairs(
            fingerprints, PigeonringFilter(max_distance, chain_length=1)
        )
    )
    neighbours = near_pairs.unionByName(near_pairs.toDF("other", "one"))
    degrees = neighbours.groupBy(F.col("one").alias("fingerprint")).agg(
        F.count("*").alias("degree")
    )
    candidates = fingerprints.join(degrees, "fingerprint", "left").filter(
        (F.col("members") > 1) | (F.col("degree") > 0)
    )
    candidates = stored(candidates)
    members = spread_join(lines, candidates, ["fingerprint"], "first")
    members = stored(
        _with_line_text(
            texts, members.select("fingerprint", "lead", F.col("first").alias("place"))
        )
    )

    likely_pairs = stored(_select_likely_pairs(members, candidates, neighbours))
    initial_components = find_connected_components(
        _similar_pairs(likely_pairs, members, min_similarity)
    )
    grouped = members.join(
        initial_components.withColumnRenamed("node", "place"), "place", "left"
    )
    grouped = grouped.select(
        "fingerprint",
        "place",
        "characters",
        F.coalesce("component", "place").alias("group"),
    )
    grouped = stored(grouped)

    self_pairs = (
        candidates.filter(F.col("members") > 1)
        .select("fingerprint", "fingerprint")
        .toDF("one", "other")
    )
    block_pairs, pools = plan_block_pairs(
        grouped, neighbours.unionByName(self_pairs), block_characters
    )
    if block_pairs.isEmpty():
        return initial_components
    unresolved = stored(
        spread_join(
            grouped.drop("characters"), stored(pools), ["fingerprint", "group"], "place"
        )
    )
    lines_with_text = unresolved.join(members.select("place", "wording"), "place")
    cross_group_edges = find_edges_between_groups(
        block_pairs, lines_with_text, _normalise_lines, min_similarity
    )
    return find_connected_components(
        cross_group_edges.unionByName(initial_components.toDF("one", "other"))
    )


def _merge_groups_by_ngrams(
    texts: DataFrame, lines: DataFrame, groups: DataFrame, min_similarity: float
) -> DataFrame:
    """Merge groups by connecting similar lines that share n-grams, regardless of their fingerprint distance."""
    lines_with_text = _with_line_text(
        texts, lines.select(F.col("first").alias("place"))
    )
    signatures = build_line_signatures(
        lines_with_text.withColumnRenamed("wording", "text"),
        _normalise_lines,
        min_similarity,
    )

    def link_hot_buckets(members: DataFrame, grouped: DataFrame) -> DataFrame:
        return find_hot_bucket_edges(
            members,
            grouped,
            partial(_with_line_text, texts),
            _normalise_lines,
            min_similarity,
        )

    for find_pairs in neighbouring_pairs, partial(
        overlapping_pairs, link_crowds=link_hot_buckets
    ):
        pairs = find_pairs(signatures, groups, min_similarity)
        if not pairs.isEmpty():
            positions = pairs.select(
                F.explode(F.array("one", "other")).alias("place")
            ).distinct()
            edges = _similar_pairs(
                pairs, stored(_with_line_text(texts, positions)), min_similarity
            )
            groups = find_connected_components(
                edges.unionByName(groups.toDF("one", "other"))
            )
    return groups


def _normalise_lines(lines: pa.Array) -> pa.Array:
    return _NORMALISER.normalised(lines)


def _with_line_text(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up each line in the documents by `place`, adding its text (`wording`) and length (`characters`)."""
    lines_by_doc = stored(
        lines.groupBy(_extract_document_key("place")).agg(
            F.collect_list(F.struct(*lines.columns)).alias("wanted")
        )
    )

    def attach_text(all_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: entry.withField("wording", all_lines[entry["place"]["line"]]),
        )

    matched_docs = bloom_prefilter(texts, lines_by_doc, "key").join(lines_by_doc, "key")
    return matched_docs.select(
        F.inline(let(F.split("text", "\n"), attach_text))
    ).withColumn("characters", F.length("wording"))


def _select_likely_pairs(
    members: DataFrame, candidates: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Select the candidate pairs to verify first.

    Each line is paired with its fingerprint's representative (`lead`), and each representative is paired with that of
    its highest-degree neighbouring fingerprint.
    """
    member_pairs = members.filter(F.col("place") != F.col("lead")).select(
        "place", "lead"
    )
    neighbour_stats = neighbours.join(
        candidates.withColumnRenamed("fingerprint", "other"), "other"
    )
    top_neighbours = neighbour_stats.groupBy(F.col("one").alias("fingerprint")).agg(
        F.max(F.struct("degree", "lead")).alias("best")
    )
    neighbour_pairs = top_neighbours.join(candidates, "fingerprint").select(
        F.greatest("lead", "best.lead"), F.least("lead", "best.lead")
    )
    return member_pairs.union(neighbour_pairs.distinct()).toDF("one", "other")


def _similar_pairs(
    pairs: DataFrame, members: DataFrame, min_similarity: float
) -> DataFrame:
    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = pc.dictionary_encode(
                pa.concat_arrays([batch["text"], batch["other_text"]])
            )
            texts = _normalise_lines(encoded.dictionary)
            pair_indices = encoded.indices.to_numpy().reshape(2, -1)
            yield batch.select(["one", "other"]).filter(
                similar_pair_mask(texts, pair_indices, min_similarity)
            )

    line_texts = members.select("place", "wording")
    pairs_with_text = spread_join(
        pairs, line_texts.toDF("other", "other_text"), ["other"], "one"
    )
    return pairs_with_text.join(line_texts.toDF("one", "text"), "one").mapInArrow(
        filter_similar, pairs.schema
    )
