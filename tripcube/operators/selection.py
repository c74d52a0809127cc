"""Dashboard selections against the cube: heatmaps, totals, facets, panels, net flow.

A selection chooses values per dimension: OR within a dimension, AND across dimensions, and a
NULL or empty choice means no restriction. The dimensions a selection restricts form its
pattern (one of 64). The cube (or the slice table) is rolled up over the open dimensions of the
patterns with GROUPING SETS; each selection is expanded only over the values it
actually chose and equi-joined to the rolled rows of its pattern. Work per selection is thus
bounded by its own choices times the grid, never by how many slices it happens to match, and
no pair of selection and cube row is ever formed for an open dimension.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcube.config import DIMENSIONS, ENDPOINTS
from tripcube.functions.labels import thousands_text
from tripcube.functions.weather import canonical_weather_name
from tripcube.operators.cube import build_cube, clamp_cells, wrap_cells
from tripcube.operators.grid import Grid

# Selection log list column for each dimension.
CHOICE_COLUMNS = {
    "month": "months",
    "weekday": "weekdays",
    "hour_band": "hour_bands",
    "weather": "weathers",
    "temp_band": "temp_bands",
}


def distinct_selections(selections: DataFrame) -> DataFrame:
    """Rows sharing a selection_id are identical copies; keep one."""
    return selections.dropDuplicates(["selection_id"])


def _domain_array(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def _chosen(dim: str, domains: dict[str, list]) -> Column:
    """The values a selection admits for one dimension, without repeats."""
    domain = _domain_array(domains[dim])
    if dim == "endpoint":
        return F.when(F.col("endpoint").isNull(), domain).otherwise(F.array(F.col("endpoint")))
    raw = F.col(CHOICE_COLUMNS[dim])
    if dim == "weather":
        raw = F.transform(raw, canonical_weather_name)
    domain = domain.cast(f"array<{'string' if dim == 'weather' else 'int'}>")
    return F.when(F.coalesce(F.size(raw), F.lit(0)) > 0, F.array_distinct(raw)).otherwise(domain)


def place_cells(cube: DataFrame, grid: Grid, placement: str) -> DataFrame:
    if placement == "clamp":
        return clamp_cells(cube, grid)
    if placement == "wrap":
        return wrap_cells(cube, grid)
    raise ValueError(f"unknown cell placement {placement!r}")


def with_centres(cells: DataFrame, grid: Grid) -> DataFrame:
    return cells.withColumns(
        {
            "latitude": grid.centre_lat(F.col("bin_lat")),
            "longitude": grid.centre_lon(F.col("bin_lon")),
        }
    )


# Stand-in value of a dimension the selection leaves open (never a real value).
OPEN = {"month": -1, "weekday": -1, "hour_band": -1, "weather": "*", "temp_band": -1, "endpoint": "*"}


def _restricts(dim: str) -> Column:
    if dim == "endpoint":
        return F.col("endpoint").isNotNull()
    return F.coalesce(F.size(F.col(CHOICE_COLUMNS[dim])), F.lit(0)) > 0


def _open_or_chosen(dim: str, domains: dict[str, list], split: bool) -> Column:
    if split:
        return _domain_array(domains[dim])
    chosen = _chosen(dim, domains)
    chosen = F.filter(chosen, lambda v: v.isNotNull())
    return F.when(_restricts(dim), chosen).otherwise(F.array(F.lit(OPEN[dim])))


def expand_open(
    selections: DataFrame, domains: dict[str, list], split: tuple[str, ...] = ()
) -> DataFrame:
    """Admitted values per restricted dimension; an open dimension keeps one stand-in value.

    ``pattern`` has bit i set when dimension i is restricted (always for ``split`` dimensions,
    which are expanded over their values so results can be told apart by them).
    """

    def bit(i: int, d: str) -> Column:
        if d in split:
            return F.lit(1 << i)
        return F.when(_restricts(d), F.lit(1 << i)).otherwise(F.lit(0))

    pattern = sum(bit(i, d) for i, d in enumerate(DIMENSIONS))
    df = selections.select(
        "selection_id", pattern.alias("pattern"),
        *[_open_or_chosen(d, domains, d in split).alias(f"_{d}") for d in DIMENSIONS],
    )
    for d in DIMENSIONS:
        df = df.withColumn(d, F.explode(f"_{d}")).drop(f"_{d}")
    return df


def roll_up_cells(cube: DataFrame) -> DataFrame:
    """The cube summed over the open dimensions of every pattern, in raw cells.

    Two GROUPING SETS aggregates follow each other, three dimensions each: the second starts from the
    sums of the first, so no row of the cube is copied for all 64 patterns. A selection then joins only
    the rows of its own pattern. Rows are bounded by patterns x slices x grid cells.
    """
    rolled = cube.select(*DIMENSIONS, "bin_lat", "bin_lon", "n")
    for part in (DIMENSIONS[:3], DIMENSIONS[3:]):
        fixed = [c for c in (*DIMENSIONS, "bin_lat", "bin_lon") if c not in part]
        sets = [[*fixed, *kept] for size in range(len(part) + 1) for kept in combinations(part, size)]
        summed = rolled.groupingSets(sets, *DIMENSIONS, "bin_lat", "bin_lon").agg(F.sum("n").alias("n"))
        rolled = summed.withColumns({d: F.coalesce(d, F.lit(OPEN[d])) for d in part})
    pattern = sum(F.when(F.col(d) != OPEN[d], 1 << i).otherwise(0) for i, d in enumerate(DIMENSIONS))
    return rolled.withColumn("pattern", pattern)


def distinct_filters(selections: DataFrame, domains: dict[str, list]) -> DataFrame:
    """(selection_id, answered_by): the smallest selection_id that asks for the same.

    The filters are grouped before they meet the selections again, so a very common one (no filter at all,
    say) is no task's burden alone.
    """
    # JSON leaves NULL fields out, so an open dimension differs from one whose choices are all invalid.
    admitted = F.to_json(F.struct(*[F.when(_restricts(d), F.sort_array(_chosen(d, domains))).alias(d) for d in DIMENSIONS]))
    asked = selections.select("selection_id", admitted.alias("filter"))
    first = asked.groupBy("filter").agg(F.min("selection_id").alias("answered_by"))
    return asked.join(first, "filter").select("selection_id", "answered_by")


def _asked_once(selections: DataFrame, filters: DataFrame) -> DataFrame:
    """The selections that answer for all that ask for the same."""
    return selections.join(filters.where("selection_id = answered_by"), "selection_id", "left_semi")


def selection_cells(
    selections: DataFrame, rollups: DataFrame, grid: Grid, domains: dict[str, list], placement: str = "clamp",
) -> DataFrame:
    """(selection_id, bin_lat, bin_lon, weight) of cells with points, from the roll-ups of a cube.

    Each distinct filter is answered once; selections that repeat it get a copy of the answer.
    """
    filters = distinct_filters(selections, domains)
    joined = expand_open(_asked_once(selections, filters), domains).join(place_cells(rollups, grid, placement), ["pattern", *DIMENSIONS])
    answers = joined.groupBy(F.col("selection_id").alias("answered_by"), "bin_lat", "bin_lon").agg(
        F.sum("n").cast("bigint").alias("weight")
    )
    return filters.join(answers.where("weight > 0"), "answered_by").select(
        "selection_id", "bin_lat", "bin_lon", "weight"
    )


def rolled_slices(slices: DataFrame, patterns: list[int]) -> DataFrame:
    """Slice counts and points summed over the open dimensions of each pattern (GROUPING SETS)."""
    sets = [[d for i, d in enumerate(DIMENSIONS) if (p >> i) & 1] for p in patterns]
    rolled = slices.groupingSets(sets, *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n_slices"),
        F.sum("n_points").alias("n_points"),
        *[F.grouping(d).alias(f"_g_{d}") for d in DIMENSIONS],
    )
    pattern = sum((1 - F.col(f"_g_{d}")) * F.lit(1 << i) for i, d in enumerate(DIMENSIONS))
    return rolled.select(
        pattern.cast("int").alias("pattern"),
        *[F.coalesce(F.col(d), F.lit(OPEN[d])).alias(d) for d in DIMENSIONS],
        "n_slices", "n_points",
    )


def slice_matches(
    selections: DataFrame, slices: DataFrame, domains: dict[str, list]
) -> DataFrame:
    """(selection_id, six dimensions, n_slices, n_points) of the matched rolled slices.

    Rows per selection are bounded by the product of its own chosen values, not by the number of
    slices it matches.
    """
    expanded = expand_open(selections, domains)
    patterns = sorted(r["pattern"] for r in expanded.select("pattern").distinct().collect()) or [0]
    return expanded.join(rolled_slices(slices, patterns), ["pattern", *DIMENSIONS], "inner")


def selection_heatmaps(
    selections: DataFrame, rollups: DataFrame, domains: dict[str, list], grid: Grid,
    placement: str = "clamp",
) -> DataFrame:
    """One row per selection and cell: the summed trip points and the cell centre."""
    cells = selection_cells(distinct_selections(selections), rollups, grid, domains, placement)
    return with_centres(cells, grid).select(
        "selection_id", "bin_lat", "bin_lon", "latitude", "longitude", "weight"
    )


def selection_totals(
    selections: DataFrame, slices: DataFrame, domains: dict[str, list]
) -> DataFrame:
    """Selected trip points per selection (0 when nothing matches), with display text.

    Each distinct filter is answered once.
    """
    distinct = distinct_selections(selections)
    filters = distinct_filters(distinct, domains)
    matches = slice_matches(_asked_once(distinct, filters), slices, domains)
    answers = matches.groupBy(F.col("selection_id").alias("answered_by")).agg(
        F.sum("n_points").cast("bigint").alias("total"),
        F.sum("n_slices").cast("bigint").alias("n_slices"),
    )
    joined = filters.join(answers, "answered_by", "left")
    total = F.coalesce(F.col("total"), F.lit(0).cast("bigint"))
    return joined.select(
        "selection_id",
        total.alias("total"),
        thousands_text(total).alias("total_text"),
        F.coalesce(F.col("n_slices"), F.lit(0).cast("bigint")).alias("n_slices"),
    )


def selection_facets(
    selections: DataFrame, slices: DataFrame, domains: dict[str, list]
) -> DataFrame:
    """Bar-chart counts: per dimension value, slices and points passing every other filter.

    Values the selection itself excludes stay, with their counts; values no passing slice has
    get zeros. The six facet expansions (each with its own dimension spread over its values)
    are unioned and answered by one roll-up of the slice table and one join. Each distinct filter is
    answered once.
    """
    distinct = distinct_selections(selections)
    filters = distinct_filters(distinct, domains)
    asked = _asked_once(distinct, filters)
    expansions = [
        expand_open(asked, domains, split=(d,)).withColumn("dimension", F.lit(d))
        .withColumn("value", F.col(d).cast("string"))
        for d in DIMENSIONS
    ]
    expanded = expansions[0]
    for e in expansions[1:]:
        expanded = expanded.unionByName(e)
    patterns = sorted(r["pattern"] for r in expanded.select("pattern").distinct().collect()) or [0]
    matches = expanded.join(rolled_slices(slices, patterns), ["pattern", *DIMENSIONS], "inner")
    counts = matches.groupBy("selection_id", "dimension", "value").agg(
        F.sum("n_slices").cast("bigint").alias("n_slices"),
        F.sum("n_points").cast("bigint").alias("n_points"),
    )
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.lit(str(v)).alias("value"))
        for d in DIMENSIONS for v in domains[d]
    ]).cast("array<struct<dimension:string,value:string>>")
    zero = F.lit(0).cast("bigint")
    answers = asked.select("selection_id", F.inline(pairs)).join(counts, ["selection_id", "dimension", "value"], "left").select(
        F.col("selection_id").alias("answered_by"), "dimension", "value",
        F.coalesce("n_slices", zero).alias("n_slices"),
        F.coalesce("n_points", zero).alias("n_points"),
    )
    return filters.join(answers, "answered_by").select("selection_id", "dimension", "value", "n_slices", "n_points")


def latest_panels(selections: DataFrame) -> DataFrame:
    """Per session with both panels: its latest left (panel 1) and right (panel 2) selection.

    Latest by requested_at, ties to the larger selection_id.
    """
    distinct = distinct_selections(selections).where(F.col("panel").isin(1, 2))
    last = distinct.groupBy("session_id", "panel").agg(
        F.max_by("selection_id", F.struct("requested_at", "selection_id")).alias("selection_id")
    )
    paired = last.groupBy("session_id").agg(
        F.max(F.when(F.col("panel") == 1, F.col("selection_id"))).alias("left_selection_id"),
        F.max(F.when(F.col("panel") == 2, F.col("selection_id"))).alias("right_selection_id"),
    )
    return paired.where(
        F.col("left_selection_id").isNotNull() & F.col("right_selection_id").isNotNull()
    )


def compare_panels(
    selections: DataFrame, rollups: DataFrame, domains: dict[str, list], grid: Grid
) -> DataFrame:
    """Left and right heatmap weights per session and cell, each panel with its own filters."""
    pairs = latest_panels(selections)
    sides = pairs.select(
        "session_id", "left_selection_id", "right_selection_id",
        F.inline(F.array(
            F.struct(F.lit("left").alias("side"), F.col("left_selection_id").alias("selection_id")),
            F.struct(F.lit("right").alias("side"), F.col("right_selection_id").alias("selection_id")),
        )),
    )
    chosen = distinct_selections(selections).join(
        sides.select("selection_id").distinct(), "selection_id", "left_semi"
    )
    per_selection = selection_cells(chosen, rollups, grid, domains)
    cells = per_selection.join(sides, "selection_id", "inner")
    out = cells.groupBy("session_id", "left_selection_id", "right_selection_id", "bin_lat", "bin_lon").agg(
        F.sum(F.when(F.col("side") == "left", F.col("weight")).otherwise(0)).cast("bigint").alias("weight_left"),
        F.sum(F.when(F.col("side") == "right", F.col("weight")).otherwise(0)).cast("bigint").alias("weight_right"),
    )
    return out.select(
        "session_id", "left_selection_id", "right_selection_id", "bin_lat", "bin_lon",
        "weight_left", "weight_right",
    )


def selection_net_flow(
    selections: DataFrame, rollups: DataFrame, domains: dict[str, list], grid: Grid
) -> DataFrame:
    """Per selection and cell: dropoffs minus pickups under its time and weather filters."""
    either = selections.withColumn("endpoint", F.lit(None).cast("string"))
    # Roll-ups that tell the endpoints apart, with both counts in one row.
    bit = 1 << DIMENSIONS.index("endpoint")
    counts = [F.sum(F.when(F.col("endpoint") == e, F.col("n")).otherwise(0)).alias(f"{e}s") for e in ENDPOINTS]
    others = [d for d in DIMENSIONS if d != "endpoint"]
    both = (
        place_cells(rollups.where(F.col("endpoint") != OPEN["endpoint"]), grid, "clamp")
        .groupBy((F.col("pattern") - bit).alias("pattern"), *others, "bin_lat", "bin_lon").agg(*counts)
    )
    filters = distinct_filters(distinct_selections(either), domains)
    asked = distinct_selections(either).join(filters.where("selection_id = answered_by"), "selection_id", "left_semi")
    answers = (
        expand_open(asked, domains).join(both, ["pattern", *others])
        .groupBy(F.col("selection_id").alias("answered_by"), "bin_lat", "bin_lon")
        .agg(F.sum("pickups").cast("bigint").alias("pickups"), F.sum("dropoffs").cast("bigint").alias("dropoffs"))
    )
    return filters.join(answers, "answered_by").where("pickups > 0 OR dropoffs > 0").select(
        "selection_id", "bin_lat", "bin_lon", "pickups", "dropoffs",
        (F.col("dropoffs") - F.col("pickups")).alias("net"),
    )


def selection_predicate(selection: dict[str, object]) -> Column:
    """One fixed selection as a filter: OR within a dimension, AND across; empty means all.

    Keys are dimension names; values are a value or a list of values.
    """
    pred = F.lit(True)
    for dim, values in selection.items():
        if dim not in DIMENSIONS:
            raise ValueError(f"unknown dimension {dim!r}")
        if values is None:
            continue
        values = list(values) if isinstance(values, (list, tuple, set, frozenset)) else [values]
        if values:
            pred = pred & F.col(dim).isin(*values)
    return pred


def query_heatmap(
    cube: DataFrame, grid: Grid, selection: dict[str, object], placement: str = "clamp"
) -> DataFrame:
    """Heatmap of one selection as weighted cell centres; the filter reaches the partitioned scan."""
    chosen = cube.where(selection_predicate(selection))
    placed = place_cells(chosen, grid, placement)
    summed = placed.groupBy("bin_lat", "bin_lon").agg(F.sum("n").cast("bigint").alias("weight"))
    return with_centres(summed.where(F.col("weight") > 0), grid).select(
        "bin_lat", "bin_lon", "latitude", "longitude", "weight"
    )


def selected_total(cube: DataFrame, selection: dict[str, object]) -> DataFrame:
    """One row: summed points of one selection (0 if none) and its display text."""
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return cube.where(selection_predicate(selection)).agg(total.alias("total")).select(
        "total", thousands_text(F.col("total")).alias("total_text")
    )


def top_cells(heatmaps: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest cells of each selection; ties to the smaller bin_lat, then bin_lon.

    Each window partition is one selection's heatmap, bounded by the grid size.
    """
    w = Window.partitionBy("selection_id").orderBy(
        F.col("weight").desc(), F.col("bin_lat").asc(), F.col("bin_lon").asc()
    )
    ranked = heatmaps.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("selection_id", "rank", "bin_lat", "bin_lon", "latitude", "longitude", "weight")


def smooth_heatmaps(heatmaps: DataFrame, radius: int = 1) -> DataFrame:
    """Spreads each cell's weight with the tent kernel (r+1-|di|)(r+1-|dj|)/(r+1)^4, unclipped.

    The kernel sums to 1, so weight is conserved; sums are kept integral and divided last.
    """
    r = int(radius)
    offsets = F.sequence(F.lit(-r), F.lit(r))
    spread = heatmaps.select(
        "selection_id", "bin_lat", "bin_lon", "weight", F.explode(offsets).alias("di")
    ).select("*", F.explode(offsets).alias("dj"))
    part = (
        F.col("weight")
        * (F.lit(r + 1) - F.abs(F.col("di")))
        * (F.lit(r + 1) - F.abs(F.col("dj")))
    )
    summed = spread.groupBy(
        "selection_id",
        (F.col("bin_lat") + F.col("di")).cast("bigint").alias("bin_lat"),
        (F.col("bin_lon") + F.col("dj")).cast("bigint").alias("bin_lon"),
    ).agg(F.sum(part).alias("_units"))
    return summed.where(F.col("_units") > 0).select(
        "selection_id", "bin_lat", "bin_lon",
        (F.col("_units") / F.lit(float((r + 1) ** 4))).alias("smoothed"),
    )


def sampled_selection_heatmaps(
    selections: DataFrame, clean: DataFrame, grid: Grid, domains: dict[str, list],
    fraction: float, seed: int,
) -> DataFrame:
    """Preview heatmaps: a cube over a Bernoulli sample of trips, weights scaled by 1/fraction.

    Sampling is the point of this job: the sample cube is about ``fraction`` of the full one.
    """
    sample_cube = build_cube(clean.sample(fraction=fraction, seed=seed), grid)
    cells = selection_cells(distinct_selections(selections), roll_up_cells(sample_cube), grid, domains)
    return with_centres(cells, grid).select(
        "selection_id", "bin_lat", "bin_lon", "latitude", "longitude",
        (F.col("weight") / F.lit(fraction)).alias("estimated_weight"),
        F.col("weight").alias("sampled_points"),
    )
