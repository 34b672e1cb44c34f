"""Tests for token store round trips, Parquet file layout and range reads."""

from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries
from riskloom.llm.token_store import (
    StoreLayout,
    read_token_range,
    read_token_store,
    write_token_store,
)
from riskloom.llm.tokens import build_text_encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_checksum,
    make_documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
)
from tests.support import values


def make_encoder(spark, name: str = queries.TOKENIZER):
    return build_text_encoder(spark, resolve_tokenizer_path(name), end_id=1)


def test_round_trip_preserves_document_tokens_and_offsets(
    cluster_like, sample_folder, sample_documents
):
    encoded_documents = [
        reference_token_ids(document.text, 1) for document in sample_documents
    ]
    offsets = accumulate(map(len, encoded_documents), initial=0)
    expected = [
        (row.doc_id, offset, len(token_ids), token_checksum(token_ids))
        for row, offset, token_ids in zip(sample_documents, offsets, encoded_documents)
    ]
    assert (
        sorted(values(queries.stored_tokens(cluster_like, sample_folder))) == expected
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_full_text_tokenization(spark, tmp_path, name):
    write_token_store(
        make_edge_case_documents(spark),
        str(tmp_path),
        make_encoder(spark, name),
        metadata=["shard", "start"],
    )
    rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()

    assert [row.doc_id for row in rows] == [None, -7, 1, 2, 3, 4, 5, 5, 6, 6, 8, 9]
    expected = Counter(
        (doc_id, *reference_token_ids(text, 1, name)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, *row.token_ids) for row in rows) == expected
    assert {tuple(row.metadata) for row in rows} == {("mine", "mine")}


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_configured_layout_and_support_range_reads(
    cluster_like, tmp_path, encoding, stored_as
):
    rows = [(doc_id, generate_text(doc_id, 150, "abc")) for doc_id in range(240)]
    path = str(tmp_path)
    layout = StoreLayout(
        encoding, row_group_bytes=16_384, page_bytes=4_096, page_rows=4
    )
    write_token_store(
        make_documents(cluster_like, rows[::-1]),
        path,
        make_encoder(cluster_like),
        layout=layout,
    )

    files = [pq.ParquetFile(file) for file in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(240))
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    column_chunk = (
        files[0].metadata.row_group(0).column(files[0].metadata.num_columns - 1)
    )
    assert (
        stored_as in column_chunk.encodings
        and column_chunk.has_offset_index
        and column_chunk.has_column_index
    )

    all_tokens = [token for _, text in rows for token in reference_token_ids(text, 1)]
    for start, end in (
        (0, 1),
        (700, 60_000),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (9, 9),
        (len(all_tokens), 10**9),
    ):
        range_rows = (
            read_token_range(cluster_like, path, start, end).orderBy("start").collect()
        )
        assert [token for row in range_rows for token in row.token_ids] == all_tokens[
            start:end
        ]


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(make_documents(spark, []), str(tmp_path), make_encoder(spark))
    assert read_token_store(spark, str(tmp_path)).isEmpty()
