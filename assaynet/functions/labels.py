"""Label encoding, class display names and class weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, sequence, transform, when

from assaynet import defaults
from assaynet.functions.scalars import ColumnOrName, as_column


def lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping of literals or columns; unknown keys return null."""
    key = as_column(key)
    return coalesce(*[when(key == k, v) for k, v in mapping.items()], lit(None))


def encode_label(
    diagnosis: ColumnOrName, codes: Mapping[str, int] = defaults.LABEL_CODES
) -> Column:
    """Map a diagnosis to its class index by exact match, without trimming or case folding."""
    return lookup(diagnosis, codes)


def class_name(
    label: ColumnOrName, names: Mapping[int, str] = defaults.CLASS_NAMES
) -> Column:
    """Return the display name for a class index, or null for an unknown class."""
    return lookup(label, names)


def one_hot(label: ColumnOrName, num_classes: Column | int) -> Column:
    """One-hot encode a label, or return null if it is not in ``[0, num_classes - 1]``."""
    label, max_label = as_column(label), lit(num_classes) - 1
    encoded = transform(
        sequence(lit(0), max_label), lambda pos: (pos == label).cast("int")
    )
    return when(label.between(0, max_label), encoded)


def class_weight(
    label: ColumnOrName, weight: Column | float = defaults.CLASS_WEIGHT
) -> Column:
    """Return a row's training loss weight: ``weight`` for class 1, and 1 for any other class."""
    label = as_column(label)
    return when(label == 1, weight).when(label != 1, 1.0)
