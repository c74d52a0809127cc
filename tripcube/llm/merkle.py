"""A Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

Rows are the leaves of a tree for each group, in the order of a key; every 16 nodes in sequence are hashed
into their parent until one is left, the group's root. The groups' roots, in the order of the groups, form
a tree of their own, whose root stands for the whole table. To check a row later, its digest and those of
its siblings on the way up are enough.

On each level, lag and lead columns of fixed offsets, in a window that holds one run of siblings, give each
node the digests before and after it; offsets past the run's length or before its first slot find nothing.
The first node of each run makes the parent. A level is a sixteenth of the one below, so no level is ever
in one task, however many rows a group has. All digests are lower-case hexadecimal SHA-256, and are hashed
as such text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcube.session import new_work_dir, stage

# Children of a node.
CHILDREN = 16

PATH = "array<struct<before: string, after: string>>"


def field_text(value: Column) -> Column:
    """A value so that values in sequence can't be confused: its length in bytes, a colon and its text; '-' for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*fields: Column) -> Column:
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to, by the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a path, level by level, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _number(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """Adds `at`, a node's place in its tree from 0, and `n`, the tree's number of nodes.

    Nodes are sorted over all tasks. Each task numbers its own, and the trees' nodes in the tasks before are added.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stage(ordered.withColumn("place", F.monotonically_increasing_id()), path)
    # The identifier's upper bits number the task.
    part = F.shiftright("place", 33).alias("part")
    sizes = placed.groupBy("tree", part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("nodes"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        "tree", "part", (F.coalesce(F.sum("nodes").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("nodes").over(tree).alias("n"),
    )
    numbered = placed.withColumn("part", part).join(shifts, ["tree", "part"])
    return numbered.select(*nodes.columns, (F.col("place") + F.col("shift")).alias("at"), "n")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds `parent`, the parent's place, and the digests of the siblings before and after each node."""
    run = Window.partitionBy("tree", "parent").orderBy("at")
    return nodes.withColumn("parent", F.floor(F.col("at") / CHILDREN)).select(
        "*",
        F.concat_ws("", *[F.lag("digest", k).over(run) for k in range(CHILDREN - 1, 0, -1)]).alias("before"),
        F.concat_ws("", *[F.lead("digest", k).over(run) for k in range(1, CHILDREN)]).alias("after"),
    )


def _levels(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The nodes of all trees, level by level; a tree's root is its only node on its last level."""
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        parents = _with_siblings(levels[-1].where("n > 1").select("tree", "at", "n", "digest")).where("at = parent * 16")
        hashed = parents.select(
            "tree", F.col("parent").alias("at"), F.ceil(F.col("n") / CHILDREN).alias("n"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        levels.append(stage(hashed, f"{path}/{len(levels)}"))
        most = -(-most // CHILDREN)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = [level.where("n = 1").select("tree", "digest") for level in levels]
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return found


def _paths(levels: list[DataFrame], tops: DataFrame, path: str) -> DataFrame:
    """The leaves with their path of siblings and the other columns of `tops`.

    `tops` has a row for each tree, with the path from its root upwards.
    """
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for height in range(len(levels) - 1, -1, -1):
        level = levels[height]
        found = level.where("n = 1").join(tops, "tree").select(*level.columns, *carried, "path")
        if above is not None:
            parents = above.select("tree", F.col("at").alias("parent"), *carried, F.col("path").alias("upper"))
            step = F.array(F.struct("before", "after"))
            inner = _with_siblings(level.where("n > 1")).join(parents, ["tree", "parent"])
            found = found.unionByName(inner.select(*level.columns, *carried, F.concat(step, "upper").alias("path")))
        above = stage(found, f"{path}/{height}") if height else found
    return above


def prove_rows(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Adds to `rows`, which have their digest in the column `leaf`, the columns `subroot`, `root` and `path`.

    A group's rows are ordered by `key` (NULL first), then by digest; groups by their UTF-8 bytes, NULL first. The root of a
    group with one row is that row's digest, and the root of a table with one group is that of the group. Repeated rows
    are leaves of their own. An empty table gives no rows.
    """
    work = new_work_dir(rows.sparkSession, "merkle")
    names = rows.columns
    own = [F.col(f"`{c}`").alias(f"row_{i}") for i, c in enumerate(names)]
    # A prefix keeps the order of the groups and puts NULL first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = _number(
        rows.select(tree, F.col(key).alias("key"), F.col("leaf").alias("digest"), *own), ["key", "digest"], f"{work}/leaves"
    )
    levels = _levels(leaves, f"{work}/levels")
    groups = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    group_levels = _levels(_number(groups, ["group"], f"{work}/groups"), f"{work}/group-levels")
    top = _roots(group_levels).select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    tops = stage(
        _paths(group_levels, top, f"{work}/group-paths")
        .select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path"),
        f"{work}/tops",
    )
    proven = _paths(levels, tops, f"{work}/paths")
    return proven.select(*[F.col(f"row_{i}").alias(c) for i, c in enumerate(names)], "subroot", "root", "path")


def verify_rows(proven: DataFrame, found: str) -> DataFrame:
    """Checks digests found later against the manifest: adds `folded_root`, which a row's digest in the column
    `found` leads to, and `verified`, whether that is the root."""
    return proven.withColumn("folded_root", fold_path(F.col(found), F.col("path"))).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
