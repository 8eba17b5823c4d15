"""Parameters of the pipeline, with the preset that the published mart uses.

Every value that shapes a result (cutoffs, aliases, proxies, band edges, field
lists) lives here so that operators stay free of literals and can be re-aimed at
another city or feed by passing a different :class:`Preset`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The eleven text fields of one request record, in feed order.
REQUEST_FIELDS: tuple[str, ...] = (
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "descriptor",
    "borough",
    "incident_zip",
    "latitude",
    "longitude",
    "agency",
    "status",
)

# Fields cut to TRUNCATE_LENGTH characters after whitespace stripping.
TRUNCATED_FIELDS: tuple[str, ...] = (
    "complaint_type",
    "descriptor",
    "borough",
    "agency",
    "status",
    "incident_zip",
)
TRUNCATE_LENGTH = 500

# Borough spellings (after trimming spaces and upper-casing) and the staged name.
BOROUGH_ALIASES: dict[str, str] = {
    "MANHATTAN": "Manhattan",
    "MN": "Manhattan",
    "BRONX": "Bronx",
    "BX": "Bronx",
    "BROOKLYN": "Brooklyn",
    "BK": "Brooklyn",
    "QUEENS": "Queens",
    "QN": "Queens",
    "STATEN ISLAND": "Staten Island",
    "SI": "Staten Island",
}
UNKNOWN_BOROUGH = "Unknown"

# The five named boroughs, in the column order of the type explorer matrix.
BOROUGHS: tuple[str, ...] = ("Manhattan", "Bronx", "Brooklyn", "Queens", "Staten Island")

# Boroughs without a station take the weather of a neighbour: target -> source.
WEATHER_PROXIES: dict[str, str] = {"Bronx": "Manhattan", "Brooklyn": "Queens"}

# Datatype code -> wide weather column, in output order.
WEATHER_METRICS: dict[str, str] = {
    "TMAX": "temp_max_c",
    "TMIN": "temp_min_c",
    "PRCP": "precipitation_mm",
    "SNOW": "snowfall_mm",
    "AWND": "wind_speed_ms",
}
WEATHER_COLUMNS: tuple[str, ...] = (
    "temp_max_c",
    "temp_min_c",
    "temp_avg_c",
    "precipitation_mm",
    "snowfall_mm",
    "wind_speed_ms",
)

# Temperature bands on the daily maximum: (lower bound inclusive, label), first match wins.
TEMPERATURE_BANDS: tuple[tuple[float, str], ...] = (
    (32, "Extreme Heat (32°C+)"),
    (27, "Hot (27–32°C)"),
    (18, "Warm (18–27°C)"),
    (5, "Cool (5–18°C)"),
)
TEMPERATURE_FALLBACK = "Cold (below 5°C)"

# Rainfall bands: (lower bound exclusive, label), first match wins.
PRECIPITATION_BANDS: tuple[tuple[float, str], ...] = (
    (25, "Heavy Rain"),
    (5, "Moderate Rain"),
    (0, "Light Rain"),
)
PRECIPITATION_FALLBACK = "Dry"

# Date flags written next to raw requests.
FLAG_FUTURE = "FUTURE_DATE"
FLAG_UNPARSEABLE = "UNPARSEABLE_DATE"

# Wall-clock zone of the feed's text dates and of the daily schedule.
FEED_TIMEZONE = "America/New_York"


@dataclass(frozen=True)
class Preset:
    """Run parameters.  The defaults reproduce the published dashboard."""

    min_created: dt.datetime = dt.datetime(2024, 8, 1)
    as_of: dt.datetime = dt.datetime(2025, 1, 4, 5, 0, 0)
    request_days_back: int | None = None
    observation_days_back: int | None = None
    coverage_start: dt.date = dt.date(2024, 6, 1)
    coverage_end: dt.date = dt.date(2025, 1, 1)
    core_datatypes: tuple[str, ...] = ("TMAX", "TMIN", "PRCP")
    borough_aliases: dict[str, str] = field(default_factory=lambda: dict(BOROUGH_ALIASES))
    weather_proxies: dict[str, str] = field(default_factory=lambda: dict(WEATHER_PROXIES))


DEFAULT = Preset()
