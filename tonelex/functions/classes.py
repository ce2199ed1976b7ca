"""Return classes: a line from -100 to 100 percent, cut into half-open spans with a label each."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWEST, HIGHEST = -100.0, 100.0
# Labels that a given number of spans may use.
LABELS = {2: {0, 1}, 3: {-1, 0, 1}}


@dataclass(frozen=True)
class ReturnClasses:
    """Labels of the spans between rising ``cuts``; a cut belongs to the span above it.

    One label more than cuts covers the whole line, so spans can neither overlap nor
    leave a gap.  Labels may repeat.
    """

    cuts: tuple[float, ...] = (-0.5, 0.5)
    labels: tuple[int, ...] = (-1, 0, 1)

    def __post_init__(self) -> None:
        line = (LOWEST, *self.cuts, HIGHEST)
        if len(self.labels) != len(line) - 1 or list(line) != sorted(set(line)):
            raise ValueError(f"cuts {self.cuts} must rise between {LOWEST} and {HIGHEST}, with one label more than cuts")
        if not set(self.labels) <= LABELS.get(len(self.labels), set(self.labels)):
            raise ValueError(f"{len(self.labels)} classes take labels from {sorted(LABELS[len(self.labels)])}")

    @classmethod
    def of(cls, classes: "ReturnClasses | Mapping[tuple[float, float], int] | None") -> "ReturnClasses":
        """Classes from themselves, from ``{(low, high): label}``, or the default for None."""
        if classes is None or isinstance(classes, cls):
            return classes or cls()
        ends = dict(classes)                                     # each span's high end must be the next one's low end
        chain = {low: (high, label) for (low, high), label in ends.items()}
        at, cuts, labels = LOWEST, [], []
        while at in chain:
            at, label = chain.pop(at)
            cuts.append(at)
            labels.append(label)
        if chain or at != HIGHEST or len(labels) != len(ends):
            raise ValueError(f"spans {sorted(ends)} do not join up from {LOWEST} to {HIGHEST}")
        return cls(tuple(cuts[:-1]), tuple(labels))

    def label(self, value: float) -> int | None:
        """Label of one number; None off the line."""
        return self.labels[bisect_right(self.cuts, value)] if LOWEST <= value < HIGHEST else None


def class_of(value: Column, intervals: "ReturnClasses | Mapping | None" = None) -> Column:
    """Label of the span that holds ``value``; null off the line."""
    classes = ReturnClasses.of(intervals)
    label = F.lit(classes.labels[-1])
    for cut, lower in reversed(list(zip(classes.cuts, classes.labels, strict=False))):
        label = F.when(value < cut, lower).otherwise(label)
    return F.when((value >= LOWEST) & (value < HIGHEST), label).cast("int")
