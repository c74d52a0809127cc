"""The cube build as staged tables: hourly weather, classified trips, grid, cube and slices.

Passes over the raw trip text: one. That pass decodes and classifies every line, joins the
(broadcast) hourly weather and writes the compact trip facts, while ``observe`` gathers the
clean-trip extent in the same pass. The grid's eight scalars are then literals, and the cube
is counted from the compact facts with map-side partial aggregation.
"""

from __future__ import annotations

import threading
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripcube.config import CELL_M, DIMENSIONS, STUDY_BOX, TIME_ZONE, Box
from tripcube.operators import cube as cube_ops
from tripcube.operators.grid import GRID_SCHEMA, Grid, grid_from_box, grid_from_extent
from tripcube.functions.calendar import KEY
from tripcube.operators.hourly import (
    HOURLY_COLUMNS,
    classify_observations,
    first_per_hour,
    local_hour_key,
)
from tripcube.operators.selection import roll_up_cells
from tripcube.operators.trips import (
    classify_trip_lines,
    clean_points,
    enriched_trips,
    extent_aggregates,
)
from tripcube.session import new_work_dir, stage
from tripcube.sources import landed
from tripcube.sources.weather import decode_weather_lines


class CubeBuild:
    """Lazily staged tables of one load of trip and weather lines.

    Each stage is computed once, written as Parquet under the shared checkpoint folder and
    re-read, so later stages and queries start from compact columnar tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        trip_lines: DataFrame,
        weather_lines: DataFrame,
        work_dir: str | None = None,
        box: Box = STUDY_BOX,
        tz: str = TIME_ZONE,
        cell_m: float = CELL_M,
        grid: Grid | None = None,
    ) -> None:
        self.spark = spark
        self.trip_lines = trip_lines
        self.weather_lines = weather_lines
        self.work_dir = work_dir or new_work_dir(spark, "build")
        self.box = box
        self.tz = tz
        self.cell_m = cell_m
        self._given_grid = grid
        self._extent: dict | None = None

    def new_path(self, name: str) -> str:
        """A folder for one call's output: results of earlier calls stay readable."""
        return f"{self.work_dir}/{name}-{uuid.uuid4().hex[:12]}"

    # weather -----------------------------------------------------------------------------
    @cached_property
    def observation_classes(self) -> DataFrame:
        """Every timed report with its local hour key and classes, decoded once and staged.

        Staging keeps the tokenizer out of filters Catalyst would otherwise re-derive per use.
        """
        keyed = classify_observations(local_hour_key(decode_weather_lines(self.weather_lines), self.tz))
        return stage(keyed, f"{self.work_dir}/observations")

    @cached_property
    def hourly(self) -> DataFrame:
        keep = [c for c in HOURLY_COLUMNS if c not in KEY]
        hourly = first_per_hour(self.observation_classes, keep).select(*HOURLY_COLUMNS)
        return stage(hourly, f"{self.work_dir}/hourly_weather")

    @cached_property
    def hourly_rows(self) -> int:
        return self.hourly.count()

    # trips -------------------------------------------------------------------------------
    @cached_property
    def facts(self) -> DataFrame:
        observation = Observation("clean_extent")
        classified = classify_trip_lines(self.trip_lines, self.hourly, self.hourly_rows, self.box)
        observed = classified.observe(observation, *extent_aggregates())
        # Not partitioned by outcome: a partitioned write sorts every task's rows by the
        # partition column first, and nearly all rows are clean anyway.
        staged = stage(observed, f"{self.work_dir}/trip_facts")
        self._extent = observation.get
        return staged

    @cached_property
    def clean(self) -> DataFrame:
        return clean_points(self.facts)

    @cached_property
    def clean_trips(self) -> DataFrame:
        """Clean trips with all that is known of them: hour key, times, fares and weather."""
        return self.facts.where(F.col("outcome") == "clean")

    @cached_property
    def enriched(self) -> DataFrame:
        return enriched_trips(self.facts)

    @property
    def extent(self) -> dict:
        if self._extent is None:
            _ = self.facts  # staging the facts records the extent
        return self._extent

    @property
    def n_clean(self) -> int:
        return int(self.extent["n_clean"])

    # grid and cube -----------------------------------------------------------------------
    @cached_property
    def grid(self) -> Grid | None:
        if self._given_grid is not None:
            return self._given_grid
        e = self.extent
        return grid_from_extent(
            self.spark, e["min_latitude"], e["max_latitude"], e["min_longitude"],
            e["max_longitude"], self.cell_m,
        )

    @property
    def cell_grid(self) -> Grid:
        """The grid that cells are placed on. A load without clean trips has none of its own; its cube is
        empty, and the grid of the study box stands in."""
        return self.grid or self.fixed_grid()

    def grid_frame(self) -> DataFrame:
        if self.grid is None:
            return self.spark.createDataFrame([], GRID_SCHEMA)
        return self.grid.to_frame(self.spark)

    @cached_property
    def cube(self) -> DataFrame:
        if self.grid is None:
            return self.spark.createDataFrame([], cube_schema())
        counted = cube_ops.build_cube(self.clean, self.grid)
        self.grid_frame().write.mode("overwrite").parquet(f"{self.work_dir}/grid")
        return stage(counted, f"{self.work_dir}/cube", partition_by=["endpoint", "month"])

    @cached_property
    def fixed_grid_cube(self) -> DataFrame:
        """The cube on the grid fixed by the study box, written with that grid's row."""
        grid = self.fixed_grid()
        grid.to_frame(self.spark).write.mode("overwrite").parquet(f"{self.work_dir}/fixed_grid")
        # A partitioned table without rows has no files to read a schema from.
        if not self.n_clean:
            return self.spark.createDataFrame([], cube_schema())
        counted = cube_ops.build_cube(self.clean, grid)
        return stage(counted, f"{self.work_dir}/fixed_grid_cube", partition_by=["endpoint", "month"])

    @cached_property
    def rollups(self) -> DataFrame:
        """The cube summed over every choice of open dimensions: what selections are answered from."""
        rolled = roll_up_cells(self.cube).sortWithinPartitions("pattern")
        return stage(rolled, f"{self.work_dir}/rollups")

    @cached_property
    def slices(self) -> DataFrame:
        return stage(cube_ops.slice_summary(self.cube), f"{self.work_dir}/slices")

    @cached_property
    def n_slices(self) -> int:
        return self.slices.count()

    @cached_property
    def domains(self) -> dict[str, list]:
        """Values of each dimension present in the cube (a few dozen at most)."""
        row = self.slices.agg(
            *[F.sort_array(F.collect_set(d)).alias(d) for d in DIMENSIONS]
        ).first()
        return {d: list(row[d]) if row is not None and row[d] is not None else [] for d in DIMENSIONS}

    def fixed_grid(self) -> Grid:
        return grid_from_box(self.spark, self.box, self.cell_m)


def cube_schema() -> str:
    return (
        "month int, weekday int, hour_band int, weather string, temp_band int, endpoint string, "
        "bin_lat bigint, bin_lon bigint, n bigint"
    )


_BUILDS: dict[tuple[str, str], tuple[tuple, CubeBuild]] = {}
_LOCK = threading.Lock()


def build_for(spark: SparkSession, folder: str) -> CubeBuild:
    """The staged build of the landed tables in ``folder``, shared by queries of one application.

    A build is replaced once more trip or weather lines have landed.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    with _LOCK:
        state = tuple(landed.table_state(spark, folder, t) for t in (landed.TRIP_LINES, landed.WEATHER_LINES))
        if key not in _BUILDS or _BUILDS[key][0] != state:
            lines = landed.trip_lines(spark, folder), landed.weather_lines(spark, folder)
            _BUILDS[key] = state, CubeBuild(spark, *lines)
        return _BUILDS[key][1]
