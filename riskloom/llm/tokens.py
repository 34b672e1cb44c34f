"""Encode text as token ids using a pretrained tokenizer file."""

import os
import zlib
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.words import (
    ArrayFunction,
    WorkerCachedFunction,
    WordCache,
    flatten_lists,
    to_list_array,
    split_words,
)

WORDS_PER_CALL = 128
SEPARATOR = "^"
SPACING_PROBE = " It's one\ttest,  of\nsome \r\n 12 34 spaces . . \x0b\x0će "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def build_text_encoder(
    spark: SparkSession, path: Path | str, end_id: int
) -> ArrayFunction:
    """Build an executor-side function that encodes each full text as a list of token ids ending in `end_id`.

    Null texts are treated as empty. The tokenizer file is read on the driver and broadcast to the executors.
    """
    return WorkerCachedFunction(
        spark, _Encoder, Path(path).read_text(encoding="utf-8"), end_id
    )


def segment_crc32(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the unsigned CRC-32 of each segment, with the ids serialised as little-endian 32-bit integers."""
    ids = np.ascontiguousarray(ids, "<i4")
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())],
        pa.int64(),
    )


def token_ids_crc32(ids: Column | str) -> Column:
    def checksums(id_lists: pa.Array) -> pa.Array:
        return segment_crc32(*flatten_lists(id_lists))

    return F.arrow_udf(checksums, "long")(ids)


class _Encoder:
    """Produces the same ids as the wrapped tokenizer, caching them per word if it is whitespace-insensitive."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._separator = self._ids(SEPARATOR)
        per_word_ids = list(chain.from_iterable(map(self._ids, SPACING_PROBE.split())))
        self._ignores_spacing = (
            self._ids(SPACING_PROBE) == per_word_ids and len(self._separator) == 1
        )
        self._word_ids = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._ignores_spacing:
            words = split_words(texts)
            ids, word_bounds = flatten_lists(
                self._word_ids(words.distinct).take(words.index)
            )
            bounds = word_bounds[words.bounds]
        else:
            ids, bounds = flatten_lists(
                self._encode_each(texts.fill_null("").to_pylist())
            )
        return to_list_array(
            np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [np.array(self._ids(text), np.int32) for text in texts],
            pa.list_(pa.int32()),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in separator-delimited batches, or one at a time if a word in the batch yields the separator id."""
        chunks = [self._encode_each([])]
        for batch in batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL):
            ids = np.array(self._ids(f" {SEPARATOR} ".join([*batch, ""])), np.int32)
            (ends,) = np.nonzero(ids == self._separator[0])
            if len(ends) == len(batch):
                chunks.append(
                    to_list_array(
                        np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                    )
                )
            else:
                chunks.append(self._encode_each(batch))
        return pa.concat_arrays(chunks)
