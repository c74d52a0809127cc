"""The roughly 100-metre grid: eight scalars sized from a coordinate extent.

Per axis, nbins = floor(metres / cell) (at least 1) and size = (max - min) / nbins degrees.
Latitude is measured along meridian 0 and longitude along the equator, so a cell is about
100 m tall and, in New York, about 76 m wide.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcube.config import CELL_M, STUDY_BOX, Box
from tripcube.functions.spatial import bin_index, cell_centre, clamp_bin, haversine_m

GRID_SCHEMA = T.StructType(
    [
        T.StructField("min_longitude", T.DoubleType()),
        T.StructField("max_longitude", T.DoubleType()),
        T.StructField("min_latitude", T.DoubleType()),
        T.StructField("max_latitude", T.DoubleType()),
        T.StructField("nbins_latitude", T.LongType()),
        T.StructField("nbins_longitude", T.LongType()),
        T.StructField("size_bin_latitude", T.DoubleType()),
        T.StructField("size_bin_longitude", T.DoubleType()),
    ]
)
GRID_COLUMNS = tuple(f.name for f in GRID_SCHEMA.fields)


@dataclass(frozen=True)
class Grid:
    """Grid parameters; used as literals in plans, so every task sees the same constants."""

    min_longitude: float
    max_longitude: float
    min_latitude: float
    max_latitude: float
    nbins_latitude: int
    nbins_longitude: int
    size_bin_latitude: float
    size_bin_longitude: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The one-row grid table (built from literals, no Python-side rows)."""
        values = asdict(self)
        return spark.range(1).select(
            *[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in GRID_SCHEMA.fields]
        )

    def bin_lat(self, lat: Column) -> Column:
        return bin_index(lat, self.min_latitude, self.size_bin_latitude).cast("bigint")

    def bin_lon(self, lon: Column) -> Column:
        return bin_index(lon, self.min_longitude, self.size_bin_longitude).cast("bigint")

    def clamp_lat(self, b: Column) -> Column:
        return clamp_bin(b, self.nbins_latitude)

    def clamp_lon(self, b: Column) -> Column:
        return clamp_bin(b, self.nbins_longitude)

    def centre_lat(self, b: Column) -> Column:
        return cell_centre(b, self.min_latitude, self.size_bin_latitude)

    def centre_lon(self, b: Column) -> Column:
        return cell_centre(b, self.min_longitude, self.size_bin_longitude)

    @property
    def n_cells(self) -> int:
        return self.nbins_latitude * self.nbins_longitude


def grid_parameters(extent: DataFrame, cell_m: float = CELL_M) -> DataFrame:
    """One-row grid from a one-row extent (min/max latitude and longitude); no row for an empty extent."""
    lat_m = haversine_m(F.col("min_latitude"), F.lit(0.0), F.col("max_latitude"), F.lit(0.0))
    lon_m = haversine_m(F.lit(0.0), F.col("min_longitude"), F.lit(0.0), F.col("max_longitude"))
    sized = extent.where(F.col("min_latitude").isNotNull()).select(
        "min_longitude", "max_longitude", "min_latitude", "max_latitude",
        F.greatest(F.floor(lat_m / cell_m), F.lit(1)).cast("bigint").alias("nbins_latitude"),
        F.greatest(F.floor(lon_m / cell_m), F.lit(1)).cast("bigint").alias("nbins_longitude"),
    )
    return sized.select(
        *GRID_COLUMNS[:6],
        ((F.col("max_latitude") - F.col("min_latitude")) / F.col("nbins_latitude")).alias(
            "size_bin_latitude"
        ),
        ((F.col("max_longitude") - F.col("min_longitude")) / F.col("nbins_longitude")).alias(
            "size_bin_longitude"
        ),
    )


def grid_from_extent(
    spark: SparkSession,
    min_latitude: float | None,
    max_latitude: float | None,
    min_longitude: float | None,
    max_longitude: float | None,
    cell_m: float = CELL_M,
) -> Grid | None:
    """Sizes the grid (in Spark, so the arithmetic is the engine's) and returns its eight scalars."""
    if min_latitude is None:
        return None
    extent = spark.range(1).select(
        F.lit(float(min_latitude)).alias("min_latitude"),
        F.lit(float(max_latitude)).alias("max_latitude"),
        F.lit(float(min_longitude)).alias("min_longitude"),
        F.lit(float(max_longitude)).alias("max_longitude"),
    )
    row = grid_parameters(extent, cell_m).first()
    return Grid(**row.asDict()) if row is not None else None


def grid_from_box(spark: SparkSession, box: Box = STUDY_BOX, cell_m: float = CELL_M) -> Grid:
    """A grid fixed by a box rather than by the data, so cubes of different loads line up."""
    return grid_from_extent(
        spark, box.min_latitude, box.max_latitude, box.min_longitude, box.max_longitude, cell_m
    )


def grid_from_frame(grid_df: DataFrame) -> Grid | None:
    row = grid_df.first()
    return Grid(**row.asDict()) if row is not None else None
