"""Map scores and conditions to labels. Null conditions are treated as false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None
) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(default)
    )


def label_by_threshold(
    score: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the label of the highest threshold that `score` meets, or `default` if it meets none."""
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    return first_matching_label(
        {label: score >= thresholds[label] for label in sorted_labels}, default
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions in ascending order, or an empty array if none match."""
    empty_array = F.array().cast("array<string>")
    label_arrays = (
        F.when(conditions[label], F.array(F.lit(label))).otherwise(empty_array)
        for label in sorted(conditions)
    )
    return F.concat(empty_array, *label_arrays)


def map_lookup(key: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_col, key)
