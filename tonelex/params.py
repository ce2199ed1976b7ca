"""Parameters of a lexicon build, their validation and their config name."""

from __future__ import annotations

from dataclasses import dataclass, replace

WEIGHT_MODES = ("only_tfidf", "only_delta", "only_abs_delta", "tfidf_x_delta", "tfidf_x_abs_delta")
TFIDF_MODES = ("only_tfidf", "tfidf_x_delta", "tfidf_x_abs_delta")


def _check_band(band, name):
    if band is None:
        return
    low, high = band
    if not (0 <= low <= high <= 100):
        raise ValueError(f"{name} band {band!r} must satisfy 0 <= low <= high <= 100")


@dataclass(frozen=True)
class LexiconParams:
    """How daily lexicons are built.

    ``min_df`` and ``max_df`` are counts when integers and shares of the
    window's mentions when fractions.  A band of ``None`` turns that side of
    the lexicon off.  ``include_cutoff_day`` lets a return dated on the
    lexicon day itself count; turn it off for lexicons that use only price
    moves known before the day begins.
    """

    look_back: int = 28
    min_df: float = 10
    max_df: float = 0.9
    ngram_range: tuple[int, int] = (1, 3)
    stemming: bool = True
    stop_list: str | None = "compact"
    mode: str = "only_delta"
    positive_band: tuple[float, float] | None = (90, 100)
    negative_band: tuple[float, float] | None = (0, 10)
    include_cutoff_day: bool = True
    tolerance: int = 4
    return_kind: str = "delta_percentage_previous_day"

    def validate(self) -> "LexiconParams":
        if self.mode not in WEIGHT_MODES:
            raise ValueError(f"unknown weighting mode {self.mode!r}; use one of {WEIGHT_MODES}")
        _check_band(self.positive_band, "positive")
        _check_band(self.negative_band, "negative")
        if self.look_back < 1:
            raise ValueError("look_back must be >= 1")
        low, high = self.ngram_range
        if low < 1 or high < low:
            raise ValueError(f"bad n-gram range {self.ngram_range!r}")
        for name in ("min_df", "max_df"):
            value = getattr(self, name)
            if value < 0 or (not is_count(value) and value > 1):
                raise ValueError(f"{name} must be a count or a share between 0 and 1")
        if self.tolerance < 1:
            raise ValueError("tolerance must be >= 1")
        return self

    @property
    def uses_tfidf(self) -> bool:
        return self.mode in TFIDF_MODES

    def with_(self, **changes) -> "LexiconParams":
        return replace(self, **changes)

    def config_name(self) -> str:
        """Name of the parameter set, safe as a folder name."""
        low, high = self.ngram_range
        parts = [self.mode, f"lb{self.look_back}", f"min{self.min_df}", f"max{self.max_df}",
                 f"ng{low}-{high}", f"stem{int(self.stemming)}", f"stop-{self.stop_list or 'none'}"]
        if not self.include_cutoff_day:
            parts.append("strict")
        if self.return_kind != LexiconParams.return_kind:
            parts.append(self.return_kind)
        return "_".join(parts)


def is_count(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)
