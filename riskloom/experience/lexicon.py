"""Lexicon-based sentiment scoring: positive and negative hits, emotions and topics.

A word is negated if it immediately follows a negator. Negation flips its polarity and drops its emotion, but
keeps its topic.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import zero_if_null, rounded_ratio
from riskloom.functions.grading import all_matching_labels, first_matching_label
from riskloom.functions.text import words
from riskloom.sources.lookups import codes, flag_lookup_matches

MAX_TEXT_LENGTH = 5000

# An aggregate score at or below this threshold triggers an alert.
ALERT_SCORE = Decimal("-0.3")

# Word lists up to this size are inlined in the query plan as hash sets to avoid a shuffle. Larger lists are joined.
MAX_INLINE_ENTRIES = 5000


def with_lexicon_hits(rows: DataFrame, text: str, lookups: DataFrame) -> DataFrame:
    """Replace the text column with `positive_hits`, `negative_hits`, `emotions` and `topics`. Rows must be distinct."""
    entries = _collect_if_small(lookups.filter(F.col("kind").isin("WORD", "NEGATOR")))
    tokenized = rows.withColumn(text, words(text))
    return (
        _score_joined(tokenized, text, lookups)
        if entries is None
        else _score_inline(tokenized, text, entries)
    )


def remove_stop_words(rows: DataFrame, column: str, lookups: DataFrame) -> DataFrame:
    """Remove stop words from an array column. Rows must be distinct, and word order may not be preserved."""
    stop_words = codes(lookups, "STOPWORD")
    entries = _collect_if_small(stop_words)
    if entries is not None:
        is_stop_word = _isin_predicate([entry.code for entry in entries])
        return rows.withColumn(
            column, F.filter(column, lambda word: ~is_stop_word(word))
        )
    flagged = flag_lookup_matches(
        rows.withColumn(column, F.explode_outer(column)), column, stop_words, "_stop"
    )
    filtered_words = F.collect_list(F.when(~F.col("_stop"), F.col(column)))
    return flagged.groupBy(*rows.drop(column).columns).agg(filtered_words.alias(column))


def _collect_if_small(entries: DataFrame) -> list[Row] | None:
    collected = (
        entries.select("kind", "code", "polarity", "emotion", "category")
        .limit(MAX_INLINE_ENTRIES + 1)
        .collect()
    )
    return collected if len(collected) <= MAX_INLINE_ENTRIES else None


def _isin_predicate(values: list[str]) -> Callable[[Column], Column]:
    return lambda word: word.isin(values)


def _score_inline(rows: DataFrame, text: str, entries: Sequence[Row]) -> DataFrame:
    lexicon = [entry for entry in entries if entry.kind == "WORD"]
    in_lexicon = _isin_predicate([entry.code for entry in lexicon])
    is_negator = _isin_predicate(
        [entry.code for entry in entries if entry.kind == "NEGATOR"]
    )
    is_positive = _isin_predicate(
        [entry.code for entry in lexicon if (entry.polarity or 0) > 0]
    )
    is_negative = _isin_predicate(
        [entry.code for entry in lexicon if (entry.polarity or 0) < 0]
    )

    def follows_negator(position: Column) -> Column:
        return (position > 0) & is_negator(F.get(text, position - 1))

    def match_labels(attribute: str, matched_words: Column) -> Column:
        words_by_label = defaultdict(list)
        for entry in lexicon:
            words_by_label[entry[attribute]].append(entry.code)
        words_by_label.pop(None, None)
        return all_matching_labels(
            {
                label: F.exists(matched_words, _isin_predicate(terms))
                for label, terms in words_by_label.items()
            }
        )

    match_columns = {
        "_plain": F.filter(
            text, lambda word, position: in_lexicon(word) & ~follows_negator(position)
        ),
        "_negated": F.filter(
            text, lambda word, position: in_lexicon(word) & follows_negator(position)
        ),
    }
    non_negated = F.col("_plain")
    negated = F.col("_negated")
    return rows.withColumns(match_columns).select(
        *rows.drop(text).columns,
        (
            F.size(F.filter(non_negated, is_positive))
            + F.size(F.filter(negated, is_negative))
        ).alias("positive_hits"),
        (
            F.size(F.filter(non_negated, is_negative))
            + F.size(F.filter(negated, is_positive))
        ).alias("negative_hits"),
        match_labels("emotion", non_negated).alias("emotions"),
        match_labels("category", F.concat(non_negated, negated)).alias("topics"),
    )


def _score_joined(rows: DataFrame, text: str, lookups: DataFrame) -> DataFrame:
    group_keys = rows.drop(text).columns
    bigrams = F.transform(
        text,
        lambda word, position: F.struct(
            word.alias("code"), F.get(text, position - 1).alias("_before")
        ),
    )
    sign = F.when(F.col("_negated"), -F.signum("polarity")).otherwise(
        F.signum("polarity")
    )
    return (
        flag_lookup_matches(
            rows.select(*group_keys, F.inline_outer(bigrams)),
            "_before",
            codes(lookups, "NEGATOR"),
            "_negated",
        )
        .join(
            codes(lookups, "WORD").select("code", "polarity", "emotion", "category"),
            "code",
            "left",
        )
        .groupBy(*group_keys)
        .agg(
            F.count_if(sign > 0).cast("int").alias("positive_hits"),
            F.count_if(sign < 0).cast("int").alias("negative_hits"),
            F.sort_array(
                F.collect_set(F.when(~F.col("_negated"), F.col("emotion")))
            ).alias("emotions"),
            F.sort_array(F.collect_set("category")).alias("topics"),
        )
    )


def sentiment_category(score: Column) -> Column:
    """Classify a score or net hit count as POSITIVE, NEGATIVE or NEUTRAL based on its sign."""
    return first_matching_label(
        {"POSITIVE": score > 0, "NEGATIVE": score < 0}, "NEUTRAL"
    )


def net_hits() -> Column:
    return F.col("positive_hits") - F.col("negative_hits")


def rounded_score(positive: Column, negative: Column) -> Column:
    """Return net hits divided by total hits, in [-1, 1] and rounded to three decimals, or 0 if there are no hits."""
    return zero_if_null(
        rounded_ratio(positive - negative, positive + negative, 3)
    ).cast("decimal(4,3)")


def pooled_score() -> Column:
    """Return an aggregate expression that applies `rounded_score` to a group's summed hit counts."""
    return rounded_score(F.sum("positive_hits"), F.sum("negative_hits"))
