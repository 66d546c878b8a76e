"""Run parameters shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


# Reasons whose protection the status report tracks (exact text).
TRACKED_REASONS = ("Apfelmehltau", "Apfelschorf", "Blattdüngung", "Ca-Düngung", "Bittersalz")

# Lower-cased product names whose whole reason text is replaced, with the reason they get.
REASON_OVERRIDES = (
    (("yaravita stopit",), "Ca-Düngung"),
    (("epso combitop", "epso top"), "Bittersalz"),
    (("ats", "supreme n"), "Chemisches Ausdünnen"),
)

# Plot-name aliases, replaced literally before field and variety are parsed.
PLOT_ALIASES = (("Neuacker Klein", "Neuacker"),)

# Products whose interval rules differ by season; only the current season's rows apply.
SEASONAL_PRODUCTS = ("Nimrod 250 EW",)

# Season names of the interval catalog: January to June, then July to December.
SPRING_SEASON = "Vorblüte"
SUMMER_SEASON = "Sommer"

# Mildew classes that are columns of the wide interval catalog.
MILDEW_CLASSES = ("hoch", "normal", "gering")


@dataclass(frozen=True)
class Settings:
    """Parameters of one run.

    ``as_of`` is the reporting instant, naive local wall time of the farms. It drives the
    days since a treatment, the rain window and the interval season. The other numbers are
    the defaults used when a catalog has no entry for a product.
    """

    as_of: dt.datetime = dt.datetime(2025, 7, 15, 12, 0, 0)
    year: int = 2025
    default_mm: float = 30.0
    default_days: float = 14.0
    factor: float = 0.75
    season: str | None = None
    tracked_reasons: tuple[str, ...] = TRACKED_REASONS
    reason_overrides: tuple[tuple[tuple[str, ...], str], ...] = REASON_OVERRIDES
    plot_aliases: tuple[tuple[str, str], ...] = PLOT_ALIASES
    seasonal_products: tuple[str, ...] = SEASONAL_PRODUCTS
    date_format: str = "dd/MM/yyyy"
    late_hours: int = 24
    min_gap_hours: int = 6
    timeline_first_day: dt.date | None = None
    timeline_last_day: dt.date | None = None
    timeline_hour: int = 12
    report_subject: str = "Behandlungsübersicht"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def timeline_days(self) -> tuple[dt.date, dt.date]:
        """First and last replayed day: the year up to ``as_of`` unless set otherwise."""
        return self.timeline_first_day or dt.date(self.year, 1, 1), self.timeline_last_day or self.as_of.date()

    @property
    def current_season(self) -> str:
        """Season of the interval catalog that applies at ``as_of``."""
        if self.season is not None:
            return self.season
        return season_for_month(self.as_of.month)

    def with_as_of(self, as_of: dt.datetime) -> "Settings":
        return replace(self, as_of=as_of)


def season_for_month(month: int) -> str:
    return SPRING_SEASON if month <= 6 else SUMMER_SEASON
