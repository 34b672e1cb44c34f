"""Tests for PII detection and disclosing-term redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.personal_data import (
    DisclosureThresholds,
    find_entity_spans,
    find_disclosing_terms,
    sanitise,
)
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    preserves_input_columns,
    make_edge_case_documents,
)
from tests.support import values


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(match)[::-1])
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entity_spans_match_reference_regexes_on_random_text(spark):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        " ",
        "-",
        "🙂",
        "é",
        "1.2.3.4",
        "256",
        "0000000000000001",
        "9" * 11,
        "(",
        "x",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0000",
        "+",
        "00000000000000",
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1_500)]
    for text, spans in (
        make_documents(spark, list(enumerate(texts)))
        .select("text", find_entity_spans(F.col("text")))
        .collect()
    ):
        actual = [(span.kind, span.start, span.end) for span in sorted(spans)]
        assert actual == reference_pii_spans(text), text


def test_sample_counts_and_digests_match_reference_without_python_udfs(
    spark, sample_folder, sample_documents, capsys
):
    result_df = queries.personal_data_spans(spark, sample_folder)
    for row, document in zip(
        result_df.orderBy("doc_id").collect(), sample_documents, strict=True
    ):
        spans = reference_pii_spans(document.text)
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == serialised_spans
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_terms_are_removed_generalised_or_kept_by_disclosure_risk(cluster_like):
    texts = [
        "Zork of Marlowe, Qux: write to a@b.example",
        "write to A@B.example for ZORK in Marlowe, qux",
        f"a@b.example once {'to ' * 40} faraway",
        f"faraway {'to ' * 40} a@b.example",
        "🙂 Marlowe has a qux",
        *["write to a market, b, for example, of in"] * 95,
    ]
    corpus_df = make_documents(cluster_like, list(enumerate(texts)))
    terms_df = find_disclosing_terms(corpus_df, DisclosureThresholds(generalise_at=0.8))

    partial_risk = pytest.approx(
        math.log((2 / 100) / (4 / 100 * 3 / 100)) / -math.log(4 / 100)
    )
    expected = [
        ("marlowe", partial_risk, "mar*"),
        ("qux", partial_risk, "[REMOVED]"),
        ("zork", 1.0, "[REMOVED]"),
    ]
    expected += [("faraway", 1.0, "[REMOVED]"), ("once", 1.0, "[REMOVED]")]
    assert sorted(values(terms_df)) == sorted(expected)
    sanitised_texts = [
        text
        for _, text in sorted(
            values(sanitise(corpus_df, terms_df), "doc_id", "sanitised")
        )
    ]
    assert sanitised_texts[0] == "[REMOVED] of mar*, [REMOVED]: write to [EMAIL]"
    assert sanitised_texts[3:] == [
        f"[REMOVED] {'to ' * 40} [EMAIL]",
        "🙂 mar* has a [REMOVED]",
        *texts[5:],
    ]


def test_removes_signature_that_discloses_header_email_in_single_document(spark):
    body = "thank you for the letter " * 20
    corpus_df = make_documents(
        spark, [(1, f"z@host.example {body}Zork"), *[(2, body)] * 9]
    )
    sanitised_rows = values(
        sanitise(corpus_df, find_disclosing_terms(corpus_df)), "doc_id", "sanitised"
    )
    assert sorted(sanitised_rows) == [(1, f"[EMAIL] {body}[REMOVED]"), *[(2, body)] * 9]


def test_long_inputs_avoid_catastrophic_backtracking_and_stack_overflow(spark):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "7" * 200_000 + ".1",
        "+1" + " " * 200_000,
    ]
    span_counts_df = make_documents(spark, list(enumerate(texts))).select(
        "doc_id", F.size(find_entity_spans(F.col("text")))
    )
    assert sorted(span_counts_df.collect()) == [(0, 0), (1, 0), (2, 1), (3, 0), (4, 0)]


def test_fully_sanitises_document_with_thousands_of_entities_and_terms(spark):
    num_entries = 5_000
    text = "".join(
        f"🙂 Person{number} writes from user{number}@host.example\n"
        for number in range(num_entries)
    )
    corpus_df = make_documents(
        spark, [(1, text), (2, text), *[(3, "writes from host example")] * 8]
    )
    sanitised_row = (
        sanitise(corpus_df, find_disclosing_terms(corpus_df))
        .filter("doc_id = 1")
        .first()
    )
    assert sanitised_row.sanitised == "🙂 [REMOVED] writes from [EMAIL]\n" * num_entries
    assert [
        (span.kind, span.start, span.end)
        for span in sanitised_row.spans
        if span.kind != "term"
    ] == reference_pii_spans(text)


def test_entities_take_precedence_over_terms_and_overlaps_are_fully_redacted(spark):
    terms_df = spark.createDataFrame(
        [("x1", "T"), ("4y", "T"), ("zork", "T")], "term string, replacement string"
    )
    corpus_df = make_documents(
        spark, [(1, "x1.2.3.4y zork,a.1.2.3.4.zork@b.example x1")]
    )
    assert sanitise(corpus_df, terms_df).first().sanitised == "x[IP]y T,[EMAIL][IP] T"


def test_handles_edge_case_rows_and_empty_input(spark):
    duplicates_df = make_documents(spark, [(None, "Zork: zork@host.example")] * 2)
    corpus_df = (
        make_edge_case_documents(spark)
        .unionByName(duplicates_df, allowMissingColumns=True)
        .fillna("mine", list(COLLIDING_COLUMNS))
    )
    sanitised_df = sanitise(corpus_df, find_disclosing_terms(corpus_df))
    rows = sanitised_df.collect()
    assert [row.sanitised for row in rows if row.spans] == ["[REMOVED]: [EMAIL]"] * 2
    assert sum(row.sanitised == row.text and row.spans == [] for row in rows) == len(
        EDGE_CASE_ROWS
    )
    assert (
        preserves_input_columns(sanitised_df)
        and find_disclosing_terms(duplicates_df).isEmpty()
    )
    assert sanitise(
        make_documents(spark, []), find_disclosing_terms(make_documents(spark, []))
    ).isEmpty()
