"""Configurable analysis settings and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Placeholder stored during collection when a field is missing from a page.
UNKNOWN = "N/A"

# Labels for the high and low engagement categories.
HIGH_ENGAGEMENT = "Fort"
LOW_ENGAGEMENT = "Faible"

# Maps search keywords to their canonical theme.
THEME_ALIASES = {
    "DataScience": "IA",
    "DataScienceInnovation": "IA",
    "Innovation": "Technology",
    "Devoloppement": "Technology",
}

# Target number of posts per collection run, split evenly across the configured themes.
POSTS_PER_RUN = 100


@dataclass(frozen=True)
class AnalysisRules:
    """Filtering, sampling and cohort threshold settings for the analysis.

    Attributes:
        theme_aliases: Mapping from keyword to canonical theme, matched exactly.
        excluded_themes: Themes to exclude. Posts without a theme are always excluded.
        capped_theme: Theme to downsample because it would otherwise dominate the statistics.
        cap: Maximum number of ``capped_theme`` posts to keep, or None for no limit.
        seed: Seed for sampling the ``capped_theme`` posts.
        quantile: Quantile used as the threshold for the viral and high-engagement cohorts.
    """

    theme_aliases: Mapping[str, str] = field(default_factory=THEME_ALIASES.copy)
    excluded_themes: tuple[str, ...] = ("hackathonsport",)
    capped_theme: str = "IA"
    cap: int | None = None
    seed: int = 42
    quantile: float = 0.9

    def __post_init__(self) -> None:
        if not 0 <= self.quantile <= 1:
            raise ValueError(f"quantile must lie between 0 and 1, not {self.quantile}")
        if self.cap is not None and self.cap < 0:
            raise ValueError(f"cap must not be negative, but is {self.cap}")


@dataclass(frozen=True)
class DensityParams:
    """DBSCAN parameters.

    A post is a core point if at least ``min_samples`` posts, including itself, are within ``eps``.
    """

    eps: float = 4.5
    min_samples: int = 28


UNCAPPED_RULES = AnalysisRules()
CAPPED_RULES = AnalysisRules(cap=220)
DEFAULT_DENSITY = DensityParams()
