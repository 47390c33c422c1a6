"""Conversion of class probability arrays to predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions.numbers import total
from scorelake.functions.text import first_match


def argmax_class(probabilities: Column, tolerance: float = 0.0) -> Column:
    """Return the 0-based index of the first probability within ``tolerance`` of the maximum."""
    top_probability = F.array_max(probabilities)
    if tolerance:
        top_probability = first_match(
            probabilities, lambda p: F.array_max(probabilities) - p <= tolerance
        )
    return (F.array_position(probabilities, top_probability) - 1).cast("int")


def class_by_threshold(
    probabilities: Column, class_index: int, threshold: float
) -> Column:
    """Return ``class_index`` if its probability reaches ``threshold``, else argmax of the rest."""
    other_probabilities = F.transform(
        probabilities, lambda p, index: F.when(index != class_index, p)
    )
    return F.when(probabilities[class_index] >= threshold, class_index).otherwise(
        argmax_class(other_probabilities)
    )


def class_name(class_index: Column, labels: Sequence[str]) -> Column:
    """Return the label at the 0-based ``class_index``, or null if it is out of range."""
    return F.get(F.lit(list(labels)).cast("array<string>"), class_index)


def class_code(label: Column, labels: Sequence[str]) -> Column:
    """Return the 0-based index of ``label`` in ``labels``, or null if it is not found."""
    position = F.array_position(F.lit(list(labels)).cast("array<string>"), label)
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def weighted_vote(
    model_probabilities: Sequence[Column], weights: Sequence[float], n_classes: int
) -> Column:
    """Return the weighted mean of several models' probability arrays (soft voting)."""

    def weighted_mean(class_index: int) -> Column:
        votes = (
            probs[class_index] * weight
            for probs, weight in zip(model_probabilities, weights, strict=True)
        )
        return total(votes) / sum(weights)

    return F.array(*map(weighted_mean, range(n_classes)))
