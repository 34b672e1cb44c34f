"""An exact edit-distance join that avoids comparing all pairs.

Based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2011): when a string is split into more segments than the number of
allowed edits, any matching string contains one of the segments unchanged, near its original position. Candidate pairs
come from an equi-join on those segments, and only candidates are scored.

This holds for any choice of split points. Each string is split into equally rare segments, so a common word such as
"Holdings" does not become a join key by itself unless the string contains nothing rarer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import find_hot_keys, fits_broadcast, salted_join
from riskloom.scratch import materialize


def fuzzy_join(left: DataFrame, right: DataFrame, min_score: int) -> DataFrame:
    """Return all pairs of left and right strings that score at least `min_score`, with their `match_score`.

    Each input has one string column and may contain duplicates; the column names must differ. The score is
    100 * (L - d) / L, rounded down, for Levenshtein distance d and longer length L. Empty strings never match.
    """
    (left_col,), (right_col,), edits = left.columns, right.columns, F.col("edits")
    shared_bit_count = F.bit_count(F.col("left_bits").bitwiseAND(F.col("right_bits")))
    distance_lower_bound = (
        F.greatest(F.bit_count("left_bits"), F.bit_count("right_bits"))
        - shared_bit_count
    )
    candidates = generate_candidates(left, right, min_score).filter(
        distance_lower_bound <= edits
    )
    pairs = candidates.groupBy(left_col, right_col).agg(F.max(edits).alias("edits"))

    distance = F.call_function("levenshtein", F.col(left_col), F.col(right_col), edits)
    longer_length = F.greatest(F.length(left_col), F.length(right_col))
    score = (
        F.floor(100 * (longer_length - distance) / longer_length)
        .cast("int")
        .alias("match_score")
    )
    return pairs.filter(distance >= 0).select(left_col, right_col, score)


def generate_candidates(left: DataFrame, right: DataFrame, min_score: int) -> DataFrame:
    """Return a row for each right-string segment found in a left string at an offset the allowed edits can reach."""
    if not 50 < min_score <= 100:
        raise ValueError("min_score must be above 50 and at most 100")
    (left_col,), length = left.columns, F.col("length")
    texts = materialize(
        _with_character_bitmask(left.distinct(), "left_bits").withColumn(
            "length", F.length(left_col)
        )
    )
    index = materialize(_build_segment_index(right, texts.select(left_col), min_score))
    probes = _build_probe_keys(texts, left_col, index, min_score)
    # The planner underestimates the probes as one row per string, and would broadcast them when the index is large.
    hinted_index = index if fits_broadcast(index) else index.hint("merge")
    candidates = salted_join(
        probes, hinted_index, ["key"], find_hot_keys(probes, "key"), left_col, "inner"
    )
    return candidates.filter(_is_length_compatible(length, min_score))


def _max_edits(longer_length: Column, min_score: int) -> Column:
    return F.floor(longer_length * (100 - min_score) / 100).cast("int")


def _max_match_length(length: Column, min_score: int) -> Column:
    return F.floor(length * 100 / min_score).cast("int")


def _segment_key(segment_text: Column) -> Column:
    return F.xxhash64("place", segment_text)


def _is_length_compatible(length: Column, min_score: int) -> Column:
    """Check whether an index row applies to probe strings of the given length.

    At least one unchanged segment has no more edits than segments on each side of it. Each edit shifts the following
    characters by at most one position, so only a few shifts need checking.
    """
    edits = F.col("edits")
    length_diff = length - F.col("size")
    is_allowed = (edits == _max_edits(F.greatest(length, "size"), min_score)) & (
        F.abs(length_diff) <= edits
    )
    return is_allowed & (
        F.abs(length_diff - F.col("shift")) <= edits - F.col("segment")
    )


def _with_word_rarities(texts: DataFrame, probe_texts: DataFrame) -> DataFrame:
    """Split each distinct string into `words`, with their length (`letters`) and IDF (`rarity`) in `probe_texts`."""
    (text_col,), (probe_col,) = texts.columns, probe_texts.columns
    doc_freqs = (
        probe_texts.select(
            F.explode(F.array_distinct(F.split(probe_col, " "))).alias("word")
        )
        .groupBy("word")
        .count()
    )
    idf = F.log((probe_texts.count() + 2) / (F.coalesce("count", F.lit(0)) + 1))
    word = F.struct("number", F.length("word").alias("letters"), idf.alias("rarity"))
    tokens = texts.distinct().select(
        text_col, F.posexplode(F.split(text_col, " ")).alias("number", "word")
    )
    return (
        tokens.join(doc_freqs, "word", "left")
        .groupBy(text_col)
        .agg(F.sort_array(F.collect_list(word)).alias("words"))
    )


def _segment_bounds() -> Column:
    """Return the offsets that split a string into `edits` + 1 non-empty segments of equal IDF weight."""
    num_segments = F.col("edits") + 1
    total_idf = F.aggregate("words.rarity", F.lit(0.0), lambda acc, idf: acc + idf)

    def advance_offset(state: Column, word: Column) -> Column:
        num_chars = F.least(
            F.ceil(word["letters"] * state["left"] / word["rarity"]),
            word["letters"] + 1,
        )
        offset = state["place"] + F.greatest(num_chars, F.lit(0)).cast("int")
        return F.struct(
            (state["left"] - word["rarity"]).alias("left"), offset.alias("place")
        )

    def append_bound(bounds: Column, segment_number: Column) -> Column:
        initial_state = F.struct(
            (total_idf * segment_number / num_segments).alias("left"),
            F.lit(0).alias("place"),
        )
        offset = F.greatest(
            F.aggregate("words", initial_state, advance_offset)["place"],
            F.element_at(bounds, -1) + 1,
        )
        return F.array_append(
            bounds, F.least(offset, F.col("size") - num_segments + segment_number)
        )

    return F.aggregate(
        F.sequence(F.lit(1), num_segments), F.array(F.lit(0)), append_bound
    )


def _build_segment_index(
    texts: DataFrame, probe_texts: DataFrame, min_score: int
) -> DataFrame:
    """Index each string's segments at every reachable offset (`place`), for each edit limit a probe string can allow."""
    (text_col,), size, segment, bounds = (
        texts.columns,
        F.col("size"),
        F.col("segment"),
        F.col("cuts"),
    )
    edits = F.sequence(
        _max_edits(size, min_score),
        _max_edits(_max_match_length(size, min_score), min_score),
    )
    return (
        _with_character_bitmask(_with_word_rarities(texts, probe_texts), "right_bits")
        .withColumn("size", F.length(text_col))
        .withColumn("edits", F.explode(edits))
        .withColumn("cuts", _segment_bounds())
        .withColumn("segment", F.explode(F.sequence(F.lit(0), "edits")))
        .withColumn("shift", F.explode(F.sequence(-segment, segment)))
        .withColumns(
            {
                "place": bounds[segment] + F.col("shift"),
                "width": bounds[segment + 1] - bounds[segment],
            }
        )
        .withColumn(
            "key",
            _segment_key(F.substring(text_col, bounds[segment] + 1, F.col("width"))),
        )
        .drop("words", "cuts")
    )


def _build_probe_keys(
    texts: DataFrame, text_col: str, index: DataFrame, min_score: int
) -> DataFrame:
    """Build each string's join keys from its substrings at every offset and width indexed for its length."""
    size = F.col("size")
    length = F.col("length")
    offset = F.col("place")
    width = F.col("width")
    spans = materialize(
        index.select("size", "edits", "segment", "shift", offset, width)
        .distinct()
        .withColumn(
            "length",
            F.explode(F.sequence(size - F.col("edits"), size + F.col("edits"))),
        )
        .filter(_is_length_compatible(length, min_score) & (offset + width <= length))
        .select(length, offset, width)
        .distinct()
    )
    # This stage is small in bytes but compute-heavy, so fix the partition count to prevent size-based coalescing.
    repartitioned = texts.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        F.xxhash64(text_col),
    )
    text_spans = salted_join(
        repartitioned,
        spans,
        ["length"],
        find_hot_keys(texts, "length"),
        text_col,
        "inner",
    )
    return text_spans.select(
        text_col,
        "left_bits",
        length,
        _segment_key(F.substring(text_col, offset + 1, width)).alias("key"),
    )


def _with_character_bitmask(texts: DataFrame, output_col: str) -> DataFrame:
    """Drop empty strings and add a bitmask of the first and second occurrence of each of 32 character classes.

    An edit clears at most one bit, so counting the bits that two strings do not share prunes most candidates
    far more cheaply than computing their edit distance.
    """
    text_col = texts.columns[0]

    def add_character(mask: Column, character: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.ascii(character), F.lit(32))
        )
        return mask.bitwiseOR(bit).bitwiseOR(F.shiftleft(mask.bitwiseAND(bit), 32))

    mask = F.aggregate(F.split(text_col, ""), F.lit(0).cast("bigint"), add_character)
    return texts.filter(F.length(text_col) > 0).withColumn(output_col, mask)
