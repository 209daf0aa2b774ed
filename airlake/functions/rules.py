"""Rule tables that decide conversions, categories, flags and tiers.

Every table here is plain data so callers can pass their own; the defaults
are the values the air-quality marts are defined with.
"""

from __future__ import annotations

from dataclasses import dataclass

# Multipliers that turn a gas reading in ppm into micrograms per cubic metre.
# Applied only when units is exactly 'ppm' and the parameter matches exactly.
PPM_TO_UGM3: dict[str, float] = {
    "co": 1145.0,
    "no2": 1880.0,
    "so2": 2620.0,
    "o3": 1960.0,
    "no": 1230.0,
    "nox": 1880.0,
}


@dataclass(frozen=True)
class CategoryScale:
    """Inclusive upper bounds on a rounded mean, lowest first, plus the label above them."""

    bands: tuple[tuple[float, str], ...]
    above: str


# Health categories by parameter: a rounded city mean up to each bound gets its label.
AQI_SCALES: dict[str, CategoryScale] = {
    "pm25": CategoryScale(
        bands=(
            (15.0, "Good"),
            (25.0, "Moderate"),
            (50.0, "Unhealthy for Sensitive Groups"),
            (100.0, "Unhealthy"),
            (250.0, "Very Unhealthy"),
        ),
        above="Hazardous",
    ),
    "pm10": CategoryScale(
        bands=(
            (45.0, "Good"),
            (100.0, "Moderate"),
            (150.0, "Unhealthy for Sensitive Groups"),
        ),
        above="Unhealthy",
    ),
}

# Daily guideline limits: a rounded city mean strictly above the limit exceeds it.
GUIDELINE_LIMITS: dict[str, float] = {
    "pm25": 15.0,
    "pm10": 45.0,
    "no2": 25.0,
    "o3": 100.0,
}

# Reliability tiers on the unrounded uptime ratio, highest first; anything lower is Low.
TIER_THRESHOLDS: tuple[tuple[float, str], ...] = ((0.9, "High"), (0.7, "Medium"))
LOWEST_TIER = "Low"
TIERS: tuple[str, ...] = ("High", "Medium", "Low")

# Accepted raw values: lower bound inclusive, upper bound exclusive, tested before conversion.
VALID_VALUE_RANGE: tuple[float, float] = (0.0, 10000.0)

# A daily run reloads run_date minus this many days through run_date.
LOOKBACK_DAYS = 7

# Hours in a day, the denominator of a station-day's coverage.
HOURS_PER_DAY = 24.0
