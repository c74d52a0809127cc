"""Landing of raw files: the text files of trips and weather stations become the line tables that all jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.session import stage
from tripcube.sources import landed
from tripcube.sources.text_files import read_text_lines

# Table, kind of its rows and names of its files.
LANDINGS = ((landed.TRIP_LINES, "trip", "*.csv"), (landed.WEATHER_LINES, "weather", "*.txt"))
LINE_COLUMNS = ("source_file", "line_no", "loaded_at", "line")


def land_raw_files(spark: SparkSession, trips: str, weather: str, output: str) -> DataFrame:
    """Reads all CSV files below the folder `trips` and all text files below `weather`, writes them below `output` as the
    tables trip_lines and weather_lines, and returns the lines of both with their kind.

    Every line is kept as it is, without its end. The tables can then be read as a folder of landed tables.
    """
    tables = []
    for folder, (table, kind, names) in zip((trips, weather), LANDINGS):
        lines = read_text_lines(spark, folder, folder, names).select(*LINE_COLUMNS)
        written = stage(lines, f"{output}/{table}.parquet")
        tables.append(written.select(F.lit(kind).alias("kind"), "source_file", "line_no", "line", "loaded_at"))
    return tables[0].unionByName(tables[1])
