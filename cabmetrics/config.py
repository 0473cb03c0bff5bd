"""Thresholds and labels of the cleaning and KPI rules.

The defaults are the values the trip-quality rules have always used; every
operator takes them from a ``CleaningRules`` instance so a caller can change
one threshold without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Hour-of-day bands: (label, first hour, hour after the last).  Hours outside
# every band, and a missing hour, get FALLBACK_BAND.  The labels are output
# data and are kept exactly, accents included.
TIME_BANDS: tuple[tuple[str, int, int], ...] = (
    ("Mañana (Pico)", 6, 10),
    ("Mediodía (Valle)", 10, 16),
    ("Tarde (Pico)", 16, 20),
    ("Noche (Valle)", 20, 24),
)
FALLBACK_BAND = "Madrugada"

# Text that the zone lookup uses for a missing value.
MISSING_TOKEN = "N/A"


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the trusted-layer rules and the zone KPIs."""

    year: int = 2022
    iqr_factor: float = 1.5
    passenger_default: int = 1
    distance_cap: float = 100.0
    fare_cap: float = 500.0
    min_kpi_minutes: float = 1.0
    top_k: int = 10
    time_bands: tuple[tuple[str, int, int], ...] = TIME_BANDS
    fallback_band: str = FALLBACK_BAND
    # Largest lookup (in rows) that is broadcast to every task; a bigger one
    # is joined with a shuffle instead.
    max_broadcast_rows: int = 1_000_000
    # Relative accuracy knob for percentile_approx (higher is more exact).
    approx_accuracy: int = 10_000
    outlier_columns: tuple[str, ...] = field(default=("trip_distance", "fare_amount"))

    @property
    def year_start(self) -> datetime:
        return datetime(self.year, 1, 1)

    @property
    def year_end(self) -> datetime:
        return datetime(self.year + 1, 1, 1)


DEFAULT_RULES = CleaningRules()
