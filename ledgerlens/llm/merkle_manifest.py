"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one tree per group, and the groups' subroots are the leaves
of a top tree. Each row's proof, the digests of its siblings on the way to the root,
comes from pointer jumping: every inner node starts with the siblings next to it and
a pointer to its parent; joining the nodes with themselves doubles how far each
pointer reaches and concatenates the siblings, so a tree of height h takes log2(h)
joins. Rows take the finished path of their parent in one last join.

Digests are lower-case hex SHA-256 throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stage

#: Children of an inner node.
FANOUT = 16
#: The top tree's name; the groups' trees are named "" (null group) or "=" and the group.
TOP = "^"
KEY = ["tree", "level", "idx"]


@dataclass
class Manifest:
    """Where each row stands (`leaves`), the path from each parent to the root (`paths`), and the root.

    `root` is None for an empty dataset.
    """

    leaves: DataFrame
    paths: DataFrame
    root: str | None


def digest_of(*parts: Column) -> Column:
    """Digest of the parts, concatenated."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: list[str]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text; "-" for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                       for x in texts])


def number_in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `idx`, the place of each row in its tree, and `size`, the rows of that tree.

    Rows are dealt out by ranges of (tree, order), so that a tree of any size spreads
    over tasks. Only the rows per range and tree are counted up to find where each range starts.
    """
    keys = ["tree", *order]
    dealt = stage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("at", F.monotonically_increasing_id())
                  .withColumn("part", F.shiftright("at", 33)), "merkle-order")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("part", "tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("part", "tree", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return dealt.join(starts, ["part", "tree"]).withColumn("idx", F.col("at") + F.col("shift")) \
        .drop("part", "at", "shift")


def grow(leaves: DataFrame) -> tuple[DataFrame, int]:
    """All inner nodes above the leaves (tree, idx, size, digest), and the height of the highest tree.

    A node has its level (leaves: 0), its place in that level, the size of the level,
    its digest and its members, the digests of its children in order.
    """
    widest = leaves.agg(F.max("size")).first()[0] or 0
    level, nodes, height = leaves.select("tree", "idx", "size", "digest"), [], 0
    while widest > 1:
        height += 1
        widest = -(-widest // FANOUT)
        level = stage(
            level.filter("size > 1").groupBy("tree", F.expr(f"idx div {FANOUT}").alias("idx")).agg(
                F.expr(f"(max(size) + {FANOUT - 1}) div {FANOUT}").alias("size"),
                F.sort_array(F.collect_list(F.struct(F.col("idx").alias("at"), "digest"))).alias("children"))
            .select("tree", F.lit(height).alias("level"), "idx", "size",
                    F.col("children.digest").alias("members"))
            .withColumn("digest", digest_of(F.array_join("members", ""))), "merkle-level")
        nodes.append(level)
    if not nodes:
        empty = leaves.limit(0).select("tree", F.lit(0).alias("level"), "idx", "size",
                                       F.array("digest").alias("members"), "digest")
        return empty, 0
    every = nodes[0]
    for more in nodes[1:]:
        every = every.unionByName(more)
    return every, height


def _step(place: Column, members: Column, node: Column, in_group: Column) -> Column:
    """One step up: the siblings on both sides, the parent's digest, and whether it belongs to the group's tree."""
    return F.struct(F.slice(members, 1, place).alias("before"), F.slice(members, place + 2, FANOUT).alias("after"),
                    node.alias("node"), in_group.alias("in_group"))


def paths_to_root(nodes: DataFrame, longest: int) -> DataFrame:
    """Each node's `path`, the steps from it to the root, by pointer jumping.

    `nodes` name their parent (up_tree, up_level, up_idx; null for the root) and their
    `place` among its members. No path has more than `longest` steps.
    """
    up = [f"up_{k}" for k in KEY]
    no_steps = F.array()

    def above(near: DataFrame, far: DataFrame) -> DataFrame:
        on = [F.col(f"near.{u}") == F.col(f"far.{k}") for u, k in zip(up, KEY)]
        return near.alias("near").join(far.alias("far"), on, "left")

    step = _step(F.col("near.place"), F.col("far.members"), F.col("far.digest"),
                 (F.col("near.tree") == F.col("near.up_tree")) & (F.col("near.tree") != TOP))
    hops = stage(above(nodes, nodes).select(
        *[f"near.{k}" for k in (*KEY, *up)],
        F.when(F.col("far.digest").isNull(), no_steps).otherwise(F.array(step)).alias("path")), "merkle-hops")
    reach = 1
    while reach < longest:
        hops = stage(above(hops, hops).select(
            *[f"near.{k}" for k in KEY], *[f"far.{u}" for u in up],
            F.concat("near.path", F.coalesce("far.path", no_steps)).alias("path")), "merkle-hops")
        reach *= 2
    return hops.select(*KEY, "path")


def build(rows: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source") -> Manifest:
    """Manifest of a table: a tree per group in the order of ids, and a tree over the groups.

    `columns` are the values that a leaf vouches for. Rows with equal ids stand in the
    order of their digests; a null id comes first. Null is a group of its own, before all
    others; groups are ordered by their UTF-8 bytes. Other columns are ignored.
    """
    group = F.col(group_col).cast("string")
    leaves = stage(rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
                               F.col(id_col).alias("id"), leaf_digest(columns).alias("digest")), "merkle-leaves")
    placed = stage(number_in_order(leaves, ["id", "digest"]), "merkle-leaves")
    inner, height = grow(placed)
    tops = inner.filter("size = 1").unionByName(
        placed.filter("size = 1").select("tree", F.lit(0).alias("level"), "idx", "size",
                                         F.array().cast("array<string>").alias("members"), "digest"))
    ranked = stage(number_in_order(tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest"),
                                   ["name"]), "merkle-subroots")
    above, top_height = grow(ranked)
    root = (above.filter("size = 1") if top_height else ranked).select("digest").first()

    # A group's highest node points into the top tree, any other one to its own tree.
    in_top = lambda c: F.when(F.col("tops") > 1, c)
    heads = tops.join(ranked.select(F.col("name").alias("tree"), F.col("idx").alias("rank"),
                                    F.col("size").alias("tops")), "tree").select(
        *KEY, "members", "digest", (F.col("rank") % FANOUT).cast("int").alias("place"),
        in_top(F.lit(TOP)).alias("up_tree"), in_top(F.lit(1)).alias("up_level"),
        in_top(F.expr(f"rank div {FANOUT}")).alias("up_idx"))
    below = lambda c: F.when(F.col("size") > 1, c)
    others = inner.filter("size > 1").unionByName(above).select(
        *KEY, "members", "digest", (F.col("idx") % FANOUT).cast("int").alias("place"),
        below(F.col("tree")).alias("up_tree"), below(F.col("level") + 1).alias("up_level"),
        below(F.expr(f"idx div {FANOUT}")).alias("up_idx"))
    nodes = stage(heads.unionByName(others), "merkle-nodes")
    paths = paths_to_root(nodes, max(height - 1, 0) + top_height) \
        .filter("level < 2").join(nodes.select(*KEY, "members", "digest"), KEY)
    return Manifest(placed, stage(paths, "merkle-paths"), root[0] if root else None)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda digest, step: digest_of(
        F.array_join(step["before"], ""), digest, F.array_join(step["after"], "")))


def proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The proof of every row: id, leaf, subroot, root and `path`, the steps from leaf to root.

    `leaves` are rows of `manifest.leaves`, by default all; further columns stay. A step has
    the sibling digests before and after, and the parent's own digest.
    """
    leaves = manifest.leaves if leaves is None else leaves
    in_tree = F.col("size") > 1
    keyed = leaves.withColumnRenamed("digest", "leaf").withColumns({
        "place": (F.col("idx") % FANOUT).cast("int"), "level": F.when(in_tree, 1).otherwise(0),
        "idx": F.expr(f"idx div {FANOUT}")})
    own = F.when(in_tree, F.array(_step(F.col("place"), F.col("members"), F.col("digest"), F.lit(True)))) \
        .otherwise(F.array())
    in_group = F.filter("path", lambda s: s["in_group"])["node"]
    found = keyed.join(manifest.paths.withColumnRenamed("path", "above"), KEY) \
        .withColumn("path", F.concat(own, "above")) \
        .withColumn("subroot", F.coalesce(F.try_element_at(in_group, F.lit(-1)), "leaf"))
    return found.withColumn("root", F.lit(manifest.root)).drop(*KEY, "place", "size", "members", "digest", "above")


def verify(manifest: Manifest, rows: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Check the rows of a table, as they are now, against the manifest.

    One row per leaf of the manifest: id, leaf, subroot, root, proof_digest (of all siblings, level by
    level and from left to right), folded_root (from the row's present values and the recorded
    siblings) and verified. A row that is gone has a null folded_root and is not verified.
    Ids should be unique; rows with equal ids are each held against every leaf of that id.
    """
    now = rows.select(F.col(id_col).alias("id"), leaf_digest(columns).alias("leaf_now"))
    leaves = manifest.leaves.alias("old").join(now.alias("new"), F.expr("old.id <=> new.id"), "left") \
        .select("old.*", "leaf_now")
    siblings = F.transform("path", lambda s: F.concat(F.array_join(s["before"], ""), F.array_join(s["after"], "")))
    return proofs(manifest, leaves).select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", digest_of(F.array_join(siblings, "")).alias("proof_digest"),
        fold(F.col("leaf_now"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
