"""How model outputs read as labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.classes import class_of

# Output order of class probabilities: classes 0, 1 and -1.
CLASS_ORDER = (0, 1, -1)


def decode_outputs(outputs: Column) -> Column:
    """Label of the first largest probability: position 1 is 0, 2 is 1, 3 is -1."""
    pos = F.array_position(outputs, F.array_max(outputs))
    return (F.when(pos == 1, F.lit(0)).when(pos == 2, F.lit(1)).when(pos == 3, F.lit(-1))).cast("int")


def decode_regression(value: Column, intervals=None) -> Column:
    """Class of a predicted return under the interval classes (null outside them)."""
    return class_of(value, intervals)
