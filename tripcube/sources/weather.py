"""Weather-station text lines: 33 whitespace-separated tokens, a run of '*' meaning missing.

Token layout (0-based): USAF, WBAN, YR--MODAHRMN (UTC), DIR, SPD, GUS, CLG, SKC, L, M, H, VSB,
MW x4 (12-15), AW x4 (16-19), W, TEMP (21, F), DEWP, SLP, ALT, STP, MAX, MIN, PCP01 (28),
PCP06, PCP24, PCPXX, SD. A line that stops early is kept, its missing tokens NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.functions.parsing import (
    compact_minute_timestamp,
    decimal_text,
    integer_text,
    whitespace_tokens,
)

HEADER_TOKEN = "USAF"
N_TOKENS = 33
CODE_TOKENS = tuple(range(12, 20))
TEMP_TOKEN = 21

PARSED_COLUMNS = (
    "source_file", "line_no", "usaf", "wban", "obs_ts",
    "mw1", "mw2", "mw3", "mw4", "aw1", "aw2", "aw3", "aw4",
    "temp_f", "dew_point_f", "pcp01",
)


def with_tokens(lines: DataFrame) -> DataFrame:
    """Adds the token array as ``_tokens``, computed exactly once per line.

    The array is produced by a one-element ``explode``: filters on the tokens (and the
    not-null filters Catalyst infers from joins on values decoded from them) then stay above
    the generator instead of being pushed down with the tokenizer inlined into each of them,
    which made the regular expression run many times per line.
    """
    return lines.select("*", F.explode(F.array(whitespace_tokens(F.col("line")))).alias("_tokens"))


def is_weather_header(tokens: Column) -> Column:
    return F.coalesce(F.get(tokens, 0) == F.lit(HEADER_TOKEN), F.lit(False))


def decoded_weather_columns(tokens: Column) -> list[Column]:

    def t(i: int) -> Column:
        return F.get(tokens, i)

    names = ["mw1", "mw2", "mw3", "mw4", "aw1", "aw2", "aw3", "aw4"]
    return [
        t(0).alias("usaf"),
        t(1).alias("wban"),
        compact_minute_timestamp(t(2)).alias("obs_ts"),
        *[integer_text(t(i)).alias(n) for i, n in zip(CODE_TOKENS, names)],
        integer_text(t(TEMP_TOKEN)).alias("temp_f"),
        integer_text(t(22)).alias("dew_point_f"),
        decimal_text(t(28)).alias("pcp01"),
    ]


def decode_weather_lines(lines: DataFrame, keep_tokens: bool = False) -> DataFrame:
    """Observations with their landing order (loaded_at) kept; headers and lines under 3 tokens dropped."""
    tok = with_tokens(lines)
    tok = tok.where((F.size("_tokens") >= 3) & ~is_weather_header(F.col("_tokens")))
    extra = [F.col("_tokens").alias("tokens")] if keep_tokens else []
    return tok.select(
        "source_file", "line_no", "loaded_at", *decoded_weather_columns(F.col("_tokens")), *extra
    )


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """Typed observations, one per data line; repeated lines each give a row."""
    return decode_weather_lines(lines).select(*PARSED_COLUMNS)
