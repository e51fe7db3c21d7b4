"""Trip cleaning by named bound profiles.

A profile bounds total_amount, trip_distance and passenger_count. Each bound
is ``(low, low_inclusive, high, high_inclusive)`` with ``None`` for an open
side. A null in any bounded column drops the row, and every profile except
``serving`` also restricts the pickup date to ``[start, end)`` in UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Bound = tuple[float | None, bool, float | None, bool]


@dataclass(frozen=True)
class Profile:
    total_amount: Bound | None
    trip_distance: Bound | None
    passenger_count: Bound | None
    date_range: bool = True


# The six cleaning profiles: bounds on total_amount, trip_distance and
# passenger_count; "(" and ")" exclude the bound, "[" and "]" include it.
PROFILES: dict[str, Profile] = {
    # analysis: (0, 5000); < 100; < 4
    "analysis": Profile((0, False, 5000, False), (None, False, 100, False), (None, False, 4, False)),
    # model: (0, 5000); (0, 500); < 4
    "model": Profile((0, False, 5000, False), (0, False, 500, False), (None, False, 4, False)),
    # long_haul: (0, 1000); (0, 600); > 0
    "long_haul": Profile((0, False, 1000, False), (0, False, 600, False), (0, False, None, False)),
    # occupied: (0, 5000); (0, 100); (0, 4]
    "occupied": Profile((0, False, 5000, False), (0, False, 100, False), (0, False, 4, True)),
    # model_occupied: (0, 3000); (0, 500); (0, 5)
    "model_occupied": Profile((0, False, 3000, False), (0, False, 500, False), (0, False, 5, False)),
    # serving: < 20; < 100; any passenger count; no date range
    "serving": Profile((None, False, 20, False), (None, False, 100, False), None, date_range=False),
}

DEFAULT_START = "2021-01-01"
DEFAULT_END = "2021-08-01"


def _bound_condition(col: str, bound: Bound) -> Column:
    lo, lo_inc, hi, hi_inc = bound
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & ((c >= lo) if lo_inc else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if hi_inc else (c < hi))
    return cond


def pickup_in_range(start: str, end: str, col: str = "tpep_pickup_datetime") -> Column:
    """Pickup date in ``[start, end)``, as instant bounds so the scan can skip row groups."""
    c = F.col(col)
    return (c >= F.to_timestamp(F.lit(start))) & (c < F.to_timestamp(F.lit(end)))


def clean_condition(
    profile: str = "analysis", start: str = DEFAULT_START, end: str = DEFAULT_END
) -> Column:
    """The filter of one cleaning profile plus, unless the profile is serving, the pickup-date range."""
    if profile not in PROFILES:
        raise ValueError(f"unknown cleaning profile {profile!r}; choose from {sorted(PROFILES)}")
    p = PROFILES[profile]
    cond = F.lit(True)
    for col, bound in (
        ("total_amount", p.total_amount),
        ("trip_distance", p.trip_distance),
        ("passenger_count", p.passenger_count),
    ):
        if bound is not None:
            cond = cond & _bound_condition(col, bound)
    if p.date_range:
        cond = cond & pickup_in_range(start, end)
    return cond


def clean_trips(
    trips: DataFrame,
    profile: str = "analysis",
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Rows of ``trips`` that pass ``profile``; columns and repeats unchanged."""
    return trips.where(clean_condition(profile, start, end))
