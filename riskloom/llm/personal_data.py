"""Detect and redact personal data (PII) and the terms that disclose it (Sánchez and Batet, "C-sanitized", 2016).

The protected entities are email addresses, IP addresses, card numbers and phone numbers. An entity e has information
content IC(e) = -log P(e), of which a co-occurring term t discloses PMI(e; t) = log(P(e, t) / (P(e) P(t))).
All three probabilities are relative document frequencies. A term whose disclosure PMI / IC reaches a threshold is
generalised or removed throughout the corpus. The implementation uses only built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.long_texts import SubstringFunction, prefix_scan, with_fast_substring
from riskloom.llm.rows import (
    document_key,
    let,
    join_lookup_struct,
    bloom_prefilter,
    spread_join,
    stored,
)

TERM = "term"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
REMOVED = "[REMOVED]"
TERM_BUCKETS = 128
SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,replacement:string>>"


@dataclass(frozen=True)
class DisclosureThresholds:
    """Minimum disclosure at which a term is generalised (`generalise_at`) or removed (`remove_at`).

    A disclosure of 1 means the term occurs only in documents containing the entity. Generalising truncates the term
    to `stem_length` characters. If that stem is still too rare to protect the entity, the term is removed.
    """

    generalise_at: float = 0.95
    remove_at: float = 1.0
    stem_length: int = 3


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    values = F.transform(
        F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0), luhn_value
    )
    checksum = F.aggregate(values, F.lit(0), lambda total, value: total + value)
    return F.length(_extract_digits(match)).between(14, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class EntityKind:
    """Detection rules for one kind of entity.

    `clue` is a cheap prefilter regex that must match for `pattern` to match. `identity` normalises a match to its
    canonical form.
    """

    name: str
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds don't affect matches; they keep long runs linear and avoid stack overflows.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda match: F.lit(True),
        F.lower,
    ),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        _is_ip_address,
        lambda match: match,
    ),
    EntityKind(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        _extract_digits,
    ),
)


def sanitise(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the personal data `spans` found in each full text, and the `sanitised` text with those spans replaced.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and a `replacement`. Spans are sorted by
    start, then kind. Entities of different kinds may overlap; terms from `find_disclosing_terms` are matched only
    outside entity spans. Null text has no spans and stays null. Each row's result depends only on its text, so ids may
    be null or duplicated. Empty input produces an empty result.
    """
    doc_terms = documents.select(document_key().alias("key"), "text").select(
        "key", F.explode(_extract_terms("text")).alias("term")
    )
    candidate_terms = stored(bloom_prefilter(doc_terms, terms, "term"))
    # Spark map lookups are linear scans, so bucket each document's terms into a map of small maps.
    replacements_by_doc = (
        spread_join(candidate_terms, terms, ["term"], "key")
        .groupBy("key", _term_bucket(F.col("term")).alias("bucket"))
        .agg(
            F.map_from_entries(F.collect_set(F.struct("term", "replacement"))).alias(
                "terms"
            )
        )
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "terms"))).alias(
                "terms"
            )
        )
    )

    joined, lookup_col = join_lookup_struct(
        documents, document_key(), stored(replacements_by_doc)
    )
    text = F.col("text")
    replacements = F.col(lookup_col)["terms"]

    def get_replacement(term: Column) -> Column:
        return replacements[_term_bucket(F.lower(term))][F.lower(term)]

    def add_term_spans(entity_spans: Column) -> Column:
        all_spans = F.sort_array(
            F.concat(
                entity_spans,
                _find_spans(
                    text, TERM_PATTERN, TERM, len(ENTITY_KINDS), get_replacement
                ),
            )
        )
        return F.when(replacements.isNull(), F.sort_array(entity_spans)).otherwise(
            let(all_spans, _drop_overlapping_terms)
        )

    with_spans = joined.withColumn(
        "spans", let(find_entity_spans(text), add_term_spans)
    ).drop(lookup_col)
    return with_spans.withColumn("sanitised", _replace_spans(text, F.col("spans")))


def find_entity_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches for each entity kind, excluding those that fail validation."""

    def find_kind_spans(rank: int, kind: EntityKind) -> Column:
        mask = f"[{kind.name.upper()}]"
        spans = _find_spans(
            text,
            kind.pattern,
            kind.name,
            rank,
            lambda match: F.when(kind.is_valid(match), mask),
        )
        return F.when(text.rlike(kind.clue), spans).otherwise(_empty_spans())

    all_spans = F.concat(
        *(find_kind_spans(rank, kind) for rank, kind in enumerate(ENTITY_KINDS))
    )
    return F.when(text.rlike("[0-9@]"), all_spans).otherwise(_empty_spans())


def find_disclosing_terms(
    documents: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Return each lowercase `term` that reaches a threshold for any entity, with its `disclosure` and `replacement`.

    Every row counts as a document, including duplicates and rows with null text. An entity present in every document
    has zero information content, so no term can disclose it.
    """
    num_documents = documents.count()
    vocabulary = stored(
        documents.select(F.explode(_extract_terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    min_disclosure = min(thresholds.generalise_at, thresholds.remove_at)
    # PMI(e; t) = IC(e) + log P(e | t)
    disclosure = 1 + F.log(F.col("together") / F.col("count")) / F.col("information")
    disclosing_terms = (
        _count_cooccurrences(documents, vocabulary, num_documents, min_disclosure)
        .filter(disclosure >= min_disclosure)
        .groupBy("term")
        .agg(
            F.max(disclosure).alias("disclosure"),
            F.min("information").alias("information"),
        )
    )

    # A stem is at least as frequent as its most frequent term, and cannot disclose more than its information content.
    stem = F.substring("term", 1, thresholds.stem_length)
    stems = vocabulary.groupBy(stem.alias("stem")).agg(
        F.log(num_documents / F.max("count")).alias("stem_information")
    )
    is_safe_stem = F.col("stem_information") < thresholds.generalise_at * F.col(
        "information"
    )
    can_generalise = (
        is_safe_stem
        & (F.col("disclosure") < thresholds.remove_at)
        & (F.col("stem") != F.col("term"))
    )
    replacement = (
        F.when(can_generalise, F.concat("stem", F.lit("*")))
        .otherwise(REMOVED)
        .alias("replacement")
    )
    return stored(
        disclosing_terms.withColumn("stem", stem)
        .join(stems, "stem")
        .select("term", "disclosure", replacement)
    )


def _empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def _extract_terms(text_col: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_col), F.lit(TERM_PATTERN), 0)
    )


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(TERM_BUCKETS))


def _find_spans(
    text: Column,
    pattern: str,
    kind: str,
    rank: int,
    get_replacement: Callable[[Column], Column],
) -> Column:
    """Return spans for the matches that have a replacement. Offsets are prefix sums of match and gap lengths."""

    def describe_match(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"), get_replacement(match).alias("replacement")
        )

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            end - match["length"], F.lit(rank), end, F.lit(kind), match["replacement"]
        )

    def has_replacement(entry: Column) -> Column:
        return entry["replacement"].isNotNull()

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            matches, gaps, lambda match, gap: F.length(gap) + match["length"]
        )
        spans = F.zip_with(
            matches,
            F.slice(prefix_scan(offset_deltas, add), 2, F.size(matches)),
            build_span,
        ).cast(SPANS_TYPE)
        return F.when(
            F.exists(matches, has_replacement), F.filter(spans, has_replacement)
        ).otherwise(_empty_spans())

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), describe_match),
        locate_matches,
    )


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element i is the maximum end offset of the first i spans."""
    return prefix_scan(spans["end"], lambda max_end, end: F.greatest(max_end, end))


def _drop_overlapping_terms(spans: Column) -> Column:
    """Drop term spans that overlap an entity. `spans` must be sorted; terms never overlap each other."""

    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            next_start = F.coalesce(F.get(spans, index + 1)["start"], span["end"])
            return (span["kind"] != TERM) | (max_ends[index] <= span["start"]) & (
                span["end"] <= next_start
            )

        return F.filter(spans, should_keep)

    return let(_running_max_end(spans), filter_spans)


def _count_cooccurrences(
    documents: DataFrame,
    vocabulary: DataFrame,
    num_documents: int,
    min_disclosure: float,
) -> DataFrame:
    """Count documents per entity-term pair (`together`), skipping terms too frequent to disclose the entity."""
    entity_docs = stored(
        documents.select(F.inline(_extract_entities_and_terms("text"))).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    mentions = entity_docs.select("row", F.explode("entities").alias("entity"))
    # Entities in exactly the same documents (e.g. directory entries) have equal disclosure, so keep one per group.
    digests = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in range(2))
    ).alias("digests")
    entity_counts = (
        mentions.groupBy("entity")
        .agg(F.count("*").alias("holders"), digests)
        .filter(F.col("holders") < num_documents)
    )
    information = F.log(num_documents / F.col("holders")).alias("information")
    entities = (
        entity_counts.groupBy("holders", "digests")
        .agg(F.min("entity").alias("entity"), information)
        .drop("digests")
    )
    doc_entities = stored(spread_join(mentions, entities, ["entity"], "row"))

    doc_terms = stored(
        spread_join(
            entity_docs.select("row", F.explode("terms").alias("term")),
            vocabulary,
            ["term"],
            "row",
        )
    )
    max_disclosure = 1 + F.log(F.col("holders") / F.col("count")) / F.col("information")
    pairs = spread_join(doc_terms, doc_entities, ["row"], "term").filter(
        max_disclosure >= min_disclosure
    )
    return pairs.groupBy("entity", "information", "term", "count").agg(
        F.count("*").alias("together")
    )


def _extract_entities_and_terms(text_col: str) -> Column:
    """Return a single-element array with the text's distinct `entities` and `terms`, or null if it has no entities."""

    def hash_entity(span: Column, substring: SubstringFunction) -> Column:
        match = substring(span["start"], span["end"])
        normalised = F.coalesce(
            *(
                F.when(span["kind"] == kind.name, kind.identity(match))
                for kind in ENTITY_KINDS
            )
        )
        return F.md5(F.concat(span["kind"], normalised))

    def build_record(spans: Column) -> Column:
        def hash_entities(substring: SubstringFunction) -> Column:
            return F.array_distinct(
                F.transform(spans, lambda span: hash_entity(span, substring))
            )

        record = F.struct(
            with_fast_substring(F.col(text_col), hash_entities).alias("entities"),
            _extract_terms(text_col).alias("terms"),
        )
        return F.when(F.size(spans) > 0, F.array(record))

    return let(find_entity_spans(F.col(text_col)), build_record)


def _replace_spans(text: Column, spans: Column) -> Column:
    def rewrite_text(max_ends: Column) -> Column:
        def join_segments(substring: SubstringFunction) -> Column:
            def build_segment(span: Column, index: Column) -> Column:
                return F.concat(
                    substring(max_ends[index], span["start"]), span["replacement"]
                )

            return F.array_join(F.transform(spans, build_segment), "")

        return F.concat(
            with_fast_substring(text, join_segments),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    return F.when(
        F.size(spans) > 0, let(_running_max_end(spans), rewrite_text)
    ).otherwise(text)
