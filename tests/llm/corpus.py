"""Small synthetic corpora for the tests."""

import random
import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.queries import TOKENIZER
from riskloom.llm.tokens import resolve_tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key",
    "size",
    "count",
    "range",
    "fingerprint",
    "term",
    "shard",
    "lines",
    "copies",
    "_spare0",
    "start",
)


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\n"),
    (4, "12 + 34 = ?"),
    (5, "One Row Twice"),
    (5, "One Row Twice"),
    (6, "an id with one text"),
    (6, "and with quite another"),
    (None, "a row without any id"),
    (-7, "Ünïcödé 🙂 é 中文字\x0bx^y <|endoftext|>\r\nİ it's"),
    (8, generate_text(8, 30_000)),
    (9, "ab" * 3_000),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of up to three partitions from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), len(row[1]) if row[1] is not None else None)
        for row in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("mine") for name in COLLIDING_COLUMNS}
    )


def preserves_input_columns(df: DataFrame) -> bool:
    return {tuple(row) for row in df.select(*COLLIDING_COLUMNS).collect()} == {
        ("mine",) * len(COLLIDING_COLUMNS)
    }


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_ids(
    text: str | None, eos_id: int, name: str = TOKENIZER
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def token_checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def reference_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force breadth-first search."""
    components = {}
    for root in sorted(nodes):
        frontier = [] if root in components else [root]
        while frontier:
            components.update(dict.fromkeys(frontier, root))
            frontier = [
                node
                for node in nodes
                if node not in components and any(has_edge(node, v) for v in frontier)
            ]
    return components
