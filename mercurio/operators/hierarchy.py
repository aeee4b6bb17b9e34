"""Resolve a parent-pointer tree (categories) into levels, top ancestors and paths.

The tree is walked one level per step with a join of the unresolved nodes
against the nodes resolved so far, so each step costs one small join and the
number of steps is the depth of the tree.  Nodes whose chain reaches a
missing parent or a loop never resolve and are reported as orphans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_SEPARATOR = " > "


def resolve_tree(nodes: DataFrame, id_col: str = "category_id", parent_col: str = "parent_id",
                 name_col: str = "name") -> DataFrame:
    """id, parent, level, top id, path and orphan flag for every node."""
    base = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"), F.col(name_col).alias("_name"))
    resolved = base.filter(F.col("_parent").isNull()).select(
        "_id", F.lit(1).alias("level"), F.col("_id").alias("top"), F.col("_name").alias("path"))
    frontier = resolved
    pending = base.filter(F.col("_parent").isNotNull())
    total = base.count()
    for _ in range(total):
        step = pending.join(
            frontier.select(F.col("_id").alias("_parent"), F.col("level").alias("_pl"),
                            F.col("top").alias("_pt"), F.col("path").alias("_pp")),
            "_parent",
        ).select(
            "_id", (F.col("_pl") + 1).alias("level"), F.col("_pt").alias("top"),
            F.concat(F.col("_pp"), F.lit(PATH_SEPARATOR), F.col("_name")).alias("path"),
        ).cache()
        if step.isEmpty():
            break
        resolved = resolved.unionByName(step)
        pending = pending.join(step.select("_id"), "_id", "left_anti")
        frontier = step
    out = base.join(resolved, "_id", "left")
    return out.select(
        F.col("_id").alias(id_col),
        F.col("_parent").alias(parent_col),
        F.col("level").cast("int").alias("level"),
        F.col("top").cast(nodes.schema[id_col].dataType).alias(f"top_{id_col}"),
        F.col("path"),
        F.col("level").isNull().alias("is_orphan"),
    )


def descendants(nodes: DataFrame, roots: DataFrame, id_col: str = "category_id",
                parent_col: str = "parent_id") -> DataFrame:
    """Ids of ``roots`` and of every node below them (one join per tree level)."""
    found = roots.select(id_col).distinct()
    frontier = found
    edges = nodes.select(id_col, parent_col).filter(F.col(parent_col).isNotNull())
    for _ in range(nodes.count()):
        children = (edges.join(frontier.select(F.col(id_col).alias(parent_col)), parent_col)
                    .select(id_col).join(found, id_col, "left_anti").distinct().cache())
        if children.isEmpty():
            break
        found = found.unionByName(children)
        frontier = children
    return found
