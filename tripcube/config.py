"""Constants that define the numbers: study box, time zone, grid cell size and class names."""

from __future__ import annotations

from dataclasses import dataclass

# Local time zone of the trip clocks; observation times are UTC.
TIME_ZONE = "America/New_York"

# Mean Earth radius, in metres, of the sphere used for haversine distances.
EARTH_RADIUS_M = 6371000.0

# Nominal edge of a grid cell in metres.
CELL_M = 100.0

# Width, in hours, of a time-of-day band (six bands per day).
HOUR_BAND_WIDTH = 4

# Width, in degrees Fahrenheit, of a temperature band.
TEMP_BAND_WIDTH = 20

# Precipitation classes of the combined MW/AW weather code, by lower bound of the code:
# below 50, 50-59, 60-69, 70-79, 80 and up.
WEATHER_CLASSES = (
    "NoPrecipitation",
    "Drizzle",
    "Rain",
    "SolidPrecipitation",
    "ShoweryPrecipitation",
)
DRY_CLASS = "NoPrecipitation"

ENDPOINTS = ("pickup", "dropoff")

# The six dimensions of the cube, in key order.
DIMENSIONS = ("month", "weekday", "hour_band", "weather", "temp_band", "endpoint")


@dataclass(frozen=True)
class Box:
    """Inclusive latitude/longitude bounds."""

    min_latitude: float
    max_latitude: float
    min_longitude: float
    max_longitude: float


# The study box: a trip is kept only if both endpoints lie inside (bounds inclusive).
STUDY_BOX = Box(min_latitude=40.5, max_latitude=40.91, min_longitude=-74.26, max_longitude=-73.69)

# Rows of a dimension table small enough to ship to every executor.
BROADCAST_MAX_ROWS = 2_000_000
