"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves, grouped into one tree for each value of a column (each language, say). Every
node carries the interval of leaf ranks that it covers. Ancestors are attached level by level by
joins on the interval, bucketed by what a node of that level spans; a row's siblings are what
its parent's interval holds besides its own. The trees' roots are the leaves of a last tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.sizing import broadcast_if_small
from verdant.llm.text import written

#: Nodes that share a parent.
FAN_OUT = 8
_ROW_BITS = 33  # monotonically_increasing_id holds the row's place in its partition in the lower 33 bits
PROOF_TYPE = "array<struct<before:string,after:string>>"


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 over the fields in order, each as its byte count, a colon and its value; null is '-'."""
    values = [F.col(f) if isinstance(f, str) else f for f in fields]
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The dataset's digest as it follows from one row's digest and the proof of its place."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def with_positions(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `position`, gapless from 0 in `order`, by one range shuffle; no task sees all rows.

    The sorted rows are written first, so that each keeps its position whatever is computed again.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(placed.withColumn("_mark", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("_mark", _ROW_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    inside = F.col("_mark").bitwiseAND((1 << _ROW_BITS) - 1)
    joined = placed.withColumn("_part", part).join(broadcast_if_small(offsets), "_part")
    return joined.withColumn("position", inside + F.col("_offset")).drop("_mark", "_part", "_offset")


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The levels of every tree, leaves first: (tree, place, low, high, digest, size, children).

    `low` and `high` are the first and last leaf rank covered, `size` the nodes of the tree on
    this level. A tree that has come down to one node is not carried on.
    """
    levels = [leaves]
    while not levels[-1].where("size > 1").isEmpty():
        child = F.struct("low", "high", "digest")
        runs = levels[-1].where("size > 1").groupBy("tree", F.expr(f"place div {FAN_OUT}").alias("place"))
        parents = runs.agg(F.array_sort(F.collect_list(child)).alias("children"), F.first("size").alias("below")).select(
            "tree",
            "place",
            F.col("children")[0]["low"].alias("low"),
            F.element_at("children", -1)["high"].alias("high"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            F.expr(f"(below + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"),
            "children",
        )
        levels.append(written(parents, "level"))
    return levels


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with (proof, subroot, root), carried down from `tops`: those of each tree's top node."""
    above = None
    for level in reversed(levels):
        top = level.where("size = 1").join(tops, "tree")
        if above is not None:
            parent = above.selectExpr("tree", "place as bucket", "low as p_low", "high as p_high", "children as siblings", "proof", "subroot", "root")
            nodes = level.where("size > 1").withColumn("bucket", F.expr(f"place div {FAN_OUT}"))
            inside = nodes.join(parent, ["tree", "bucket"]).where("p_low <= low and high <= p_high")
            before = F.expr("array_join(transform(filter(siblings, s -> s.high < low), s -> s.digest), '')")
            after = F.expr("array_join(transform(filter(siblings, s -> s.low > high), s -> s.digest), '')")
            step = F.array(F.struct(before.alias("before"), after.alias("after")))
            inside = inside.withColumn("proof", F.concat(step, "proof"))
            top = top.unionByName(inside.drop("bucket", "p_low", "p_high", "siblings"))
        above = top
    return above


def dataset_manifest(rows: DataFrame, fields: Sequence[str], tree: str = "lang", order: str = "doc_id", carried: Sequence[str] = ()) -> DataFrame:
    """(order, *carried, leaf, subroot, root, proof) of every row.

    `leaf` is the row's digest over `fields`, `subroot` that of all rows with the same value of
    `tree`, and `root` that of the whole dataset. `folded_root` of a leaf and its proof gives the
    root again, so a copy of the row can be checked without the rest. Leaves are in `order`, nulls
    first, then by digest: repeated rows are leaves of their own. Rows whose `tree` is null form
    the first tree. An empty dataset gives no rows. Texts of any length enter as digests only.
    """
    leaves = rows.select(
        F.col(tree).alias("_tree"), F.col(order).alias("_order"), row_digest(*fields).alias("digest"), F.struct(F.lit(0).alias("_"), *carried).alias("_carried")
    )
    leaves = written(with_positions(leaves, ["_tree", "_order", "digest"]), "leaves")
    # A tree is known by the position of its first leaf, which also puts the trees in order.
    trees = leaves.groupBy("_tree").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    leaves = leaves.join(broadcast_if_small(trees.withColumnRenamed("_tree", "_name")), F.col("_tree").eqNullSafe(F.col("_name")))
    leaves = leaves.select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), F.col("position").alias("low"), F.col("position").alias("high"),
        "digest", "size", "_order", "_carried",
    )
    levels = _grown(leaves)

    tops = [level.where("size = 1").select("tree", "low", "high", "digest") for level in levels]
    for more in tops[1:]:
        tops[0] = tops[0].unionByName(more)
    subroots = with_positions(tops[0], ["tree"]).withColumnRenamed("tree", "of_tree")
    count = subroots.count()
    subroots = subroots.selectExpr("0L as tree", "position as place", "low", "high", "digest", f"{count}L as size", "of_tree")
    crown = _grown(subroots)
    root = crown[-1].where("size = 1").select("tree", F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"))
    proofs = _with_proofs(crown, root.withColumn("proof", F.array().cast(PROOF_TYPE)))
    proofs = written(proofs.selectExpr("of_tree as tree", "proof", "digest as subroot", "root"), "subroots")

    found = _with_proofs(levels, broadcast_if_small(proofs))
    return found.select(F.col("_order").alias(order), *(F.col("_carried")[c].alias(c) for c in carried), F.col("digest").alias("leaf"), "subroot", "root", "proof")
