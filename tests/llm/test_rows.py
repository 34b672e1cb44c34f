"""Tests for the helpers shared by the corpus operators."""

from riskloom.llm import rows


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(rows, "FILTER_CELLS", 1 << 10)
    filtered_df = rows.bloom_prefilter(spark.range(50_000), spark.range(500), "id")
    assert (
        filtered_df.columns == ["id"] and filtered_df.filter("id < 500").count() == 500
    )
    assert filtered_df.count() < 520
