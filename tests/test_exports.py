"""Round trips through the enriched part files and the cube document."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F

from tripcube.plans import export
from tripcube.plans import queries as jobs
from tripcube.plans.build import build_for
from tripcube.sources.cube_document import read_cube_document
from tripcube.sources.enriched_csv import N_ENRICHED_FIELDS, read_enriched_fields


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_enriched_part_files_round_trip(spark, sf001):
    build = build_for(spark, sf001)
    path = export.write_enriched(build, f"{build.work_dir}/enriched_test")
    fields = read_enriched_fields(spark, path)
    assert fields.where(F.size("f") != N_ENRICHED_FIELDS).count() == 0
    back = export.read_enriched_csv(spark, path)
    parsed = jobs.parse_trip_lines(spark, sf001).select(
        "source_file", "line_no", "pickup_ts", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"
    )
    hourly = build.hourly.select("year", "month", "day", "hour", "weather_code", "temp_f")
    want = build.enriched.join(parsed, ["source_file", "line_no"]).join(
        hourly, ["year", "month", "day", "hour"]
    ).select(*back.columns)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_cube_document_is_one_json_document(spark, sf001):
    build = build_for(spark, sf001)
    path = export.write_document(build, f"{build.work_dir}/document_test")
    parts = sorted(glob.glob(f"{_local(path)}/part-*"))
    text = "".join(open(p).read() for p in parts)
    doc = json.loads(text)
    grid = build.grid_frame().first().asDict()
    assert doc["parameters"] == grid
    assert len(doc["queries"]) == build.n_slices
    assert set(doc["queries"][0]) == {"month", "weekday", "hour", "weather", "temperature", "typeOp", "heatmap"}
    slices, grid_df = read_cube_document(spark, path)
    assert grid_df.first().asDict() == grid
    loaded = jobs.heatmap_cube(spark, sf001)
    back = export.load_cube_document(spark, sf001)
    assert back.exceptAll(loaded).count() == 0 and loaded.exceptAll(back).count() == 0
    for q in doc["queries"][:50]:
        assert q["heatmap"] == sorted(q["heatmap"])
