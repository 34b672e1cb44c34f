"""Tests for inner-product and cosine vector search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, statements
from riskloom.llm.quantised_search import cosine_bounds, nearest_by_cosine, quantise
from riskloom.llm.threshold_search import threshold_top_k, top_inner_products
from riskloom.llm.tiles import TileSizes
from tests.support import assert_same_rows, values

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
SEARCHES = {
    "inner product": (
        top_inner_products,
        queries.highest_inner_products,
        statements.HIGHEST_INNER_PRODUCTS_SQL,
    ),
    "cosine": (
        nearest_by_cosine,
        queries.nearest_neighbours,
        statements.NEAREST_NEIGHBOURS_SQL,
    ),
}


def run_reference_sql(statement: str, vectors_df):
    with duckdb.connect() as connection:
        return (
            connection.register("embeddings", vectors_df.toArrow())
            .sql(statement)
            .to_arrow_table()
        )


@pytest.mark.parametrize("name", SEARCHES)
def test_search_has_full_recall_on_sample(spark, sample_folder, name):
    _, query, statement = SEARCHES[name]
    vectors_df = spark.read.parquet(f"{sample_folder}/embeddings.parquet")
    assert_same_rows(
        query(spark, sample_folder), run_reference_sql(statement, vectors_df)
    )


@pytest.mark.parametrize("name", SEARCHES)
def test_handles_ties_and_invalid_vectors_across_tiles(spark, name):
    search, _, statement = SEARCHES[name]
    rng = np.random.default_rng(6)
    rows = list(
        enumerate(rng.normal(size=(60, 4))[rng.integers(60, size=600)].tolist(), -100)
    )
    rows += [
        (500, None),
        (550, [1.0, None, 0.0, 0.0]),
        (600, [math.nan] * 4),
        (601, [math.inf] * 4),
        (650, [0.0] * 4),
    ]
    vectors_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    duplicated_df = vectors_df.union(vectors_df).withColumns(
        {name: F.lit("mine") for name in ("id", "vector", "tile", "score")}
    )
    actual_df = search(
        duplicated_df.filter("vec_id % 50 = 0"),
        duplicated_df,
        tiling=TileSizes(query_rows=10, candidate_rows=300),
    )
    assert_same_rows(actual_df, run_reference_sql(statement, vectors_df))


def test_handles_few_candidates_mixed_dimensions_and_large_values(spark):
    large_vector = [2.0**22, 1 / 256]
    vectors_df = spark.createDataFrame(
        [(0, large_vector), (1, large_vector), (2, [2.0**90]), (None, [1.0])],
        EMBEDDING_SCHEMA,
    )
    query_df = vectors_df.filter("vec_id = 0")
    assert values(top_inner_products(query_df, vectors_df)) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 2**60 + 1),
    ]
    assert values(nearest_by_cosine(query_df, vectors_df)) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
    ]
    for search in top_inner_products, nearest_by_cosine:
        assert (
            search(query_df, query_df).isEmpty()
            and search(query_df, vectors_df.limit(0)).isEmpty()
        )
        assert search(vectors_df.limit(0), vectors_df.limit(0)).isEmpty()


def test_threshold_top_k_terminates_early():
    rng = np.random.default_rng(7)
    vectors, query_vectors = (
        np.floor(rng.normal(size=(num_rows, 3)) * 256) for num_rows in (50_000, 20)
    )
    _, scores, scored_counts = threshold_top_k(
        query_vectors, vectors, np.full(20, -1), 5
    )
    assert np.array_equal(scores, -np.sort(-(query_vectors @ vectors.T), axis=1)[:, :5])
    assert scored_counts.max() < len(vectors) / 4


def test_cosine_bounds_contain_exact_values_and_prune_most_pairs():
    vectors = np.random.default_rng(8).normal(size=(2_000, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = cosine_bounds(quantise(vectors[:50]), quantise(vectors))
    cosines = unit_vectors[:50] @ unit_vectors.T
    assert ((lower <= cosines) & (cosines <= upper)).all()
    assert (upper >= np.sort(lower, axis=1)[:, -5, None]).mean() < 0.01
