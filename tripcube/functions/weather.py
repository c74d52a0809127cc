"""Weather code, precipitation class and temperature band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcube.config import DRY_CLASS, TEMP_BAND_WIDTH, WEATHER_CLASSES

PRESENT_WEATHER = ("mw1", "mw2", "mw3", "mw4")
AUTOMATED_WEATHER = ("aw1", "aw2", "aw3", "aw4")


def weather_code(*codes: Column) -> Column:
    """Numeric maximum of the manual (MW) and automated (AW) codes, a missing code counting as 0."""
    if not codes:
        codes = tuple(F.col(c) for c in PRESENT_WEATHER + AUTOMATED_WEATHER)
    return F.greatest(*[F.coalesce(c, F.lit(0)) for c in codes]).cast("int")


def weather_class(code: Column) -> Column:
    """One scale for both code families: <50, 50-59, 60-69, 70-79, >=80."""
    no_precip, drizzle, rain, solid, showery = WEATHER_CLASSES
    return (
        F.when(code < 50, no_precip)
        .when(code < 60, drizzle)
        .when(code < 70, rain)
        .when(code < 80, solid)
        .otherwise(showery)
    )


def temperature_band(temp_f: Column, width: int = TEMP_BAND_WIDTH) -> Column:
    """max(0, floor(temp / width) + 1); NULL temperature gives NULL (greatest would skip it)."""
    return F.when(
        temp_f.isNotNull(), F.greatest(F.lit(0), F.floor(temp_f / F.lit(width)) + 1).cast("int")
    )


def is_wet(weather: Column) -> Column:
    return weather != F.lit(DRY_CLASS)


def canonical_weather_name(name: Column) -> Column:
    """Class name for text matching a class ignoring case and surrounding white space; else NULL."""
    cleaned = F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    lookup = F.create_map(*[x for c in WEATHER_CLASSES for x in (F.lit(c.lower()), F.lit(c))])
    return F.try_element_at(lookup, cleaned)


def trimmed_weather_name(name: Column) -> Column:
    """Class name when it matches one, else the trimmed text itself."""
    return F.coalesce(canonical_weather_name(name), F.regexp_replace(name, r"^\s+|\s+$", ""))
