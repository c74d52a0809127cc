"""The dashboard's cube document: ``{"parameters": {grid}, "queries": [slice, ...]}``.

Written without collecting the cube: one JSON line per slice, plus a head line that opens the
document and a tail line that closes it. Range partitioning on (part, slice key) keeps the part
files in document order, so concatenating them by name gives one valid JSON document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcube.operators.cube import DOCUMENT_NAMES
from tripcube.operators.grid import GRID_SCHEMA, Grid

SLICE_KEYS = tuple(DOCUMENT_NAMES[d] for d in DOCUMENT_NAMES)
SLICE_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("weather", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("typeOp", T.StringType()),
        T.StructField("heatmap", T.ArrayType(T.ArrayType(T.LongType()))),
    ]
)
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("parameters", GRID_SCHEMA),
        T.StructField("queries", T.ArrayType(SLICE_SCHEMA)),
    ]
)
HEAD, BODY, TAIL = 0, 1, 2


def write_cube_document(slices: DataFrame, grid: Grid, path: str) -> None:
    """Writes nested slices (``operators.cube.nest_heatmaps``) and the grid as one document."""
    spark = slices.sparkSession
    key = F.struct(*[F.col(k) for k in SLICE_KEYS])
    first = slices.agg(F.min(key).alias("k")).first()["k"]
    first_key = F.struct(*[F.lit(first[k]).alias(k) for k in SLICE_KEYS]) if first else None
    body_json = F.to_json(F.struct(*[F.col(c) for c in SLICE_SCHEMA.fieldNames()]))
    is_first = (key == first_key) if first_key is not None else F.lit(True)
    body = slices.select(
        F.lit(BODY).alias("part"), key.alias("k"),
        F.when(is_first, body_json).otherwise(F.concat(F.lit(","), body_json)).alias("value"),
    )
    params = grid.to_frame(spark).select(F.to_json(F.struct(*GRID_SCHEMA.fieldNames())).alias("p")).first()["p"]
    empty_key = F.struct(*[F.lit(None).cast(SLICE_SCHEMA[k].dataType).alias(k) for k in SLICE_KEYS])
    ends = spark.createDataFrame(
        [(HEAD, '{"parameters":' + params + ',"queries":['), (TAIL, "]}")], "part int, value string"
    ).select("part", empty_key.alias("k"), "value")
    doc = ends.unionByName(body)
    ordered = doc.repartitionByRange("part", "k").sortWithinPartitions("part", "k")
    ordered.select("value").write.mode("overwrite").text(path)


def read_cube_document(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(slices, grid) from a document written by ``write_cube_document``, one JSON line per slice."""
    lines = spark.read.text(path)
    head = lines.where(F.col("value").startswith('{"parameters":'))
    grid = head.select(
        F.from_json(F.concat(F.col("value"), F.lit("]}")), DOCUMENT_SCHEMA)["parameters"].alias("p")
    ).select("p.*")
    body = lines.where(
        ~F.col("value").startswith('{"parameters":') & (F.col("value") != "]}") & (F.col("value") != "")
    )
    text = F.regexp_replace(F.col("value"), r"^,", "")
    slices = body.select(F.from_json(text, SLICE_SCHEMA).alias("s")).select("s.*")
    return slices, grid


def read_cube_document_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(slices, grid) from a single-file document in any JSON layout."""
    doc = spark.read.schema(DOCUMENT_SCHEMA).json(path, multiLine=True)
    slices = doc.select(F.inline("queries"))
    grid = doc.select("parameters.*")
    return slices, grid
