"""Column expressions that scale to texts with many spans.

Spark locates a code point by scanning from the start of the string, and appends to an array by copying it. Doing either
once per span is quadratic, so both are done in blocks here.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.rows import let

CHUNK_CHARACTERS = 256

SubstringFunction = Callable[[Column, Column], Column]
"""Returns the substring [start, end), using zero-based code point offsets. The result is empty unless start < end."""


def with_fast_substring(
    text: Column, body: Callable[[SubstringFunction], Column]
) -> Column:
    """Call `body` with a substring function for `text` whose cost depends on the substring's length, not its offset."""

    def apply_body(chunks: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            first, last = (
                F.floor(offset / CHUNK_CHARACTERS).cast("int")
                for offset in (start, F.greatest(start, end))
            )
            joined_chunks = F.array_join(
                F.slice(chunks, first + 1, last - first + 1), ""
            )
            return joined_chunks.substr(start % CHUNK_CHARACTERS + 1, end - start)

        return body(substring)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARACTERS}}}+"), 0),
        apply_body,
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix scan of an integer array. `combine` must be associative.

    Element i combines 0 with the first i values, so the result is one element longer than the input.
    """

    def scan(array: Column, initial: Column) -> Column:
        def append_next(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

        return F.aggregate(array, F.array(initial).cast("array<int>"), append_next)

    def split_into_blocks(array: Column) -> Column:
        width = F.sqrt(F.size(array)).cast("int") + 8
        return F.transform(
            F.sequence(F.lit(0), F.size(array), width),
            lambda start: F.slice(array, start + 1, width),
        )

    def scan_blocks(blocks: Column) -> Column:
        prefixes = scan(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
        )
        prefixes = F.slice(prefixes, 1, F.size(blocks))
        scans = F.zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.slice(scan(block, prefix), 2, F.size(block)),
        )
        return F.concat(F.array(F.lit(0)), F.flatten(scans))

    return let(let(values, split_into_blocks), scan_blocks)
