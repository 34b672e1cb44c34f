"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)
and pigeonring filtering of candidate pairs."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.components import find_connected_components
from riskloom.llm.hamming import (
    PigeonringFilter,
    majority_bits,
    find_near_fingerprint_pairs,
)
from riskloom.llm.rows import document_key, unused_column_name, spread_join, stored
from riskloom.llm.words import bounds_from_sizes, map_texts

HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of each full text: the bits set in over half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time. A text with
    fewer than `shingle_words` words forms one shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Groups are connected components of similar fingerprints. Only distinct fingerprints are compared, so exact
    duplicates add no comparisons, but each still gets an output row. Texts without words and rows with null ids are
    grouped like any others. A group with only null ids has a null `component_id`. Empty input gives an empty result.
    """
    fingerprints, groups = _fingerprint_groups(documents, shingle_words, max_distance)
    return spread_join(fingerprints, groups, ["fingerprint"], "key").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each group found by `find_near_duplicate_groups`."""
    _, groups = _fingerprint_groups(documents, shingle_words, max_distance)
    # Primitive numeric join keys let the join and the deduplication share one shuffle.
    keys = {
        f"{unused_column_name(documents)}_{field}": document_key()[field]
        for field in ("id", "digest")
    }
    canonical = groups.filter("holds_first").select("first.*").toDF(*keys)
    return (
        documents.withColumns(keys)
        .join(canonical, list(keys), "left_semi")
        .dropDuplicates(list(keys))
        .drop(*keys)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = [np.empty(0, np.uint64)]
    for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes.append(
            np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        )
    return pa.array(
        majority_bits(
            np.concatenate(hashes),
            bounds_from_sizes([len(segment) for segment in hashes[1:]]),
        )
    )


def _fingerprint_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each row and the group assignment of each distinct fingerprint.

    `first` is a fingerprint's smallest document key. `holds_first` is true if it is also the smallest in the group.
    """
    fingerprint_col = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = stored(
        documents.select("doc_id", document_key().alias("key"), fingerprint_col)
    )
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.min("doc_id").alias("own_id")
        )
    )
    edges = find_near_fingerprint_pairs(
        distinct_fingerprints,
        PigeonringFilter(max_distance, chain_length=max(1, max_distance)),
        spanning=True,
    )
    components = stored(
        find_connected_components(edges)
        .withColumnRenamed("node", "fingerprint")
        .join(distinct_fingerprints, "fingerprint")
    )
    canonical = components.groupBy("component").agg(
        F.min("first").alias("head"), F.min("own_id").alias("head_id")
    )
    assignments = spread_join(
        components, canonical, ["component"], "fingerprint"
    ).select("fingerprint", "head", "head_id")
    return fingerprints, distinct_fingerprints.join(
        assignments, "fingerprint", "left"
    ).select(
        "fingerprint",
        "first",
        F.coalesce("head_id", "own_id").alias("component_id"),
        (F.coalesce("head", "first") == F.col("first")).alias("holds_first"),
    )
