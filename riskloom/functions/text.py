"""Column expressions for tokenisation, personal name normalisation and delimited strings."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of Unicode letters, preserving accents. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name, strip accents and punctuation, and sort its tokens. Return an empty string if none remain."""

    # Spark has no built-in for Unicode normalisation.
    @F.pandas_udf("string")
    def normalize_nfd(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    unaccented_name = F.upper(
        F.regexp_replace(normalize_nfd(F.coalesce(name, F.lit(""))), r"\p{M}+", "")
    )
    return F.array_join(
        F.sort_array(
            F.regexp_extract_all(unaccented_name, F.lit(r"[\p{L}\p{Nd}]+"), 0)
        ),
        " ",
    )


def joined(items: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Join an array into a delimited string, returning null for an empty array."""
    return F.when(F.size(items) > 0, F.array_join(items, separator))


def explode_delimited(text: Column | str) -> Column:
    """Explode a string produced by `joined` into one row per item. Null input yields no rows."""
    return F.explode(F.split(text, LIST_SEPARATOR))
