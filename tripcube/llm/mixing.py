"""Mixing of sources to target weights by weighted fair queueing.

Each source plays its documents in a shuffled order, again and again if its target asks for it,
at most `PASSES` times. A document that ends after c words of its source's stream has the virtual
finish time c / target: every source reaches time 1 when it has given its target. Sorted by
virtual finish time, any stretch of the mix holds the sources in the target proportions. The mix ends where
its running total reaches the budget. The whole budget ends at time 1 for all sources alike; a document that
lies across that point counts with the words before it.

Running totals are taken in blocks of each source and in ranges of the sorted mix, so neither a source nor the
mix is ever in one task. The order follows from the ids of the documents, not from how their files are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripcube.llm.common import read_table, word_count
from tripcube.session import new_work_dir, stage

# Times that a document may be taken.
PASSES = 3
# Blocks in which the running total of a source is taken.
BLOCKS = 1024
# Sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their names.
WEIGHTS = 3


def source_targets(sizes: DataFrame, budget_share: float = 1.0) -> DataFrame:
    """Target words of each source, from (source, source_size).

    The budget is shared by weight. No target exceeds PASSES times the source's size; what a source
    can't take is shared among the others by weight, until all fit.
    """
    names = W.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", ((F.row_number().over(names) - 1) % WEIGHTS + 1).cast("double"))
    most = (F.col("source_size") * PASSES).cast("double")
    # Sources fill up in the order of their limit per weight. Each row asks: if all before it are full,
    # what does a unit of weight get of the rest? The first source that this doesn't fill sets the level.
    order = W.orderBy(F.col("limit"), F.col("source").asc_nulls_last())
    full = order.rowsBetween(W.unboundedPreceding, -1)
    rest = order.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(float(budget_share))
        - F.coalesce(F.sum("most").over(full), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    leveled = weighed.withColumn("most", most).withColumn("limit", most / F.col("weight")).withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("limit"), F.struct("limit", "level"))).over(everything)["level"]
    return leveled.select(
        "source", "source_size", F.coalesce(F.least("most", F.col("weight") * reached), "most").alias("target")
    )


def _taken(start: Column, size: Column, target: Column) -> Column:
    """Words of a document, placed at `start` in its source's stream, that lie before the target."""
    return F.greatest(F.lit(0), F.least(size, F.floor(target).cast("bigint") - start)).cast("bigint")


def virtual_times(docs: DataFrame, seed: int = 7) -> DataFrame:
    """A row for each document and pass of its source: start in the source's stream and virtual finish time.

    `docs` has doc_id, source, size and a unique row_id, which only tells rows of equal doc_id and size apart. NULL is a
    source like any other.
    """
    order = F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("shuffled"), "doc_id", "size")
    placed = docs.select("row_id", "source", "size", order.alias("order")).withColumn(
        "block", F.pmod("order.shuffled", F.lit(BLOCKS)).cast("int")
    )
    blocks = placed.groupBy("source", "block").agg(F.sum("size").alias("words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    before = W.partitionBy("source").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        blocks.withColumn("block_start", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("of", F.col("block").alias("at"), "block_start", "source_size", "target")
    )
    within = W.partitionBy("source", "block").orderBy("order", "row_id").rowsBetween(W.unboundedPreceding, -1)
    positioned = (
        placed.withColumn("own_start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    )
    last_pass = F.greatest(F.lit(1), F.ceil(F.try_divide("target", "source_size"))).cast("int")
    start = F.col("pass") * F.col("source_size") + F.col("block_start") + F.col("own_start")
    return (
        positioned.withColumn("pass", F.explode(F.sequence(F.lit(0), F.coalesce(last_pass, F.lit(1)) - 1)))
        .withColumn("start", start)
        .select(
            "row_id", "order", "source", "size", "source_size", "target", "pass", "start",
            F.coalesce(F.try_divide(F.col("start") + F.col("size"), "target"), F.lit(0.0)).alias("finish"),
            _taken(F.col("start"), F.col("size"), F.col("target")).alias("taken"),
        )
    )


def mix_sources(docs: DataFrame, path: str, seed: int = 7, budget_share: float = 1.0) -> DataFrame:
    """The mix in its order: rows of virtual_times, sorted by virtual finish time, up to the total budget.

    `place` numbers them in that order. The budget is a share of all words of `docs`; the document in which it ends counts with
    the words before the end. Documents without words are in the mix once.
    """
    times = virtual_times(docs, seed).where((F.col("taken") > 0) | (F.col("size") == 0) & (F.col("pass") == 0))
    # What lies before its source's target is done by time 1.
    order = [F.least("finish", F.lit(1.0)), F.col("order"), F.col("pass"), F.col("row_id")]
    ordered = times.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stage(ordered.withColumn("place", F.monotonically_increasing_id()), path)
    # The upper bits of the place number the range.
    placed = placed.withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy("range").agg(F.sum("taken").alias("words"))
    # As many rows as the sort has tasks.
    earlier = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = ranges.select("range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("range_start"))
    within = W.partitionBy("range").orderBy("place").rowsBetween(W.unboundedPreceding, -1)
    budget = int((docs.agg(F.sum("size")).first()[0] or 0) * budget_share)
    left = F.lit(budget) - F.col("range_start") - F.coalesce(F.sum("taken").over(within), F.lit(0))
    cut = placed.join(starts, "range").withColumn("left", left)
    return cut.where((F.col("left") > 0) | (F.col("size") == 0)).withColumn("taken", F.least("taken", "left")).drop("left", "range", "range_start")


def _sized(docs: DataFrame, work: str) -> DataFrame:
    """Documents without their text, each with a row_id, staged so that texts are counted once."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return stage(sized.withColumn("row_id", F.monotonically_increasing_id()), f"{work}/sized")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    work = new_work_dir(spark, "mix")
    docs = _sized(read_table(spark, folder, "documents"), work)
    taken = mix_sources(docs, f"{work}/mix").groupBy("row_id").agg(F.sum("taken").alias("mixed"))
    sources = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    return (
        docs.join(taken, "row_id", "left")
        .join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("mixed", F.lit(0)).cast("bigint").alias("taken"))
    )


def repeat_to_targets(docs: DataFrame) -> DataFrame:
    """Rows of `docs` (doc_id, text, source, ...) as often as the mix takes them, at most PASSES times, in the mix's order.

    Documents stay whole: one that the budget ends in counts if at least half of it is taken. Rows that
    repeat a doc_id count as one document. Documents without words stay once.
    """
    work = new_work_dir(docs.sparkSession, "mix")
    sized = docs.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum(word_count(F.col("text"))).alias("size"))
    listed = stage(sized.withColumn("row_id", F.monotonically_increasing_id()), f"{work}/sized")
    mixed = stage(mix_sources(listed, f"{work}/order"), f"{work}/mix")
    times = (
        mixed.groupBy("row_id")
        .agg(F.sum("taken").alias("taken"), F.max("size").alias("size"), F.sort_array(F.collect_list("place")).alias("places"))
        .withColumn("times", F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(1)).cast("int"))
    )
    wanted = listed.join(times, "row_id").select(
        F.col("doc_id").alias("of"), F.explode(F.slice("places", F.lit(1), F.col("times"))).alias("place")
    )
    found = docs.alias("docs").join(wanted.alias("mix"), F.col("docs.doc_id").eqNullSafe(F.col("mix.of")))
    return found.orderBy("mix.place").select("docs.*")
