"""Audit parameters, gathered in one frozen dataclass.

Every operator takes its thresholds and periods as arguments; the defaults below are
the ones the audit uses.  Pass a modified copy (``dataclasses.replace``) to change them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class AuditConfig:
    # Year of the monthly trip files the analyses read (matched on source_month).
    year: str = "2025"
    # Optional pickup-time window [start, end) applied on top of the file year, for
    # analyses that should drop stray pickups instead of keeping them with their file.
    pickup_start: dt.date | None = None
    pickup_end: dt.date | None = None
    # Ghost-trip rules: speed limit in mph, teleporter seconds and fare, stationary fare.
    max_speed_mph: float = 65.0
    teleport_seconds: int = 60
    teleport_fare: float = 20.0
    stationary_fare: float = 0.0
    # Plausible trips for the speed grid: 0.01 < hours < 3 and 0 < speed < 65.
    min_trip_hours: float = 0.01
    max_trip_hours: float = 3.0
    # Speed bands by pickup hour.
    peak_hours: tuple[int, ...] = (8, 9)
    off_peak_hours: tuple[int, ...] = (22, 23, 0, 1, 2, 3, 4, 5, 6)
    # Rain cohorts in millimetres per day.
    rainy_mm: float = 1.0
    heavy_mm: float = 10.0
    # Correlation cut-offs for the tip-surcharge label and the rain label.
    tip_corr_cutoff: float = 0.3
    rain_elastic: float = -0.3
    rain_moderate: float = -0.1
    rain_inverse: float = 0.1
    # First-quarter comparison periods, half-open [start, end).
    before_start: dt.date = dt.date(2024, 1, 1)
    before_end: dt.date = dt.date(2024, 4, 1)
    after_start: dt.date = dt.date(2025, 1, 1)
    after_end: dt.date = dt.date(2025, 4, 1)
    # Imputation of a missing month from the same month one and two years earlier.
    impute_weight_one_year: float = 0.7
    impute_weight_two_years: float = 0.3
    # Largest dimension table that may be broadcast to every executor.
    max_broadcast_rows: int = 1_000_000


DEFAULT_CONFIG = AuditConfig()
