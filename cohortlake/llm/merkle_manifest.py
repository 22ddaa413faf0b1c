"""A manifest that proves which rows a dataset holds, and finds changed ones.

Every row is hashed to a leaf.  Leaves stand in a tree for each group, sorted by
id; every eight neighbours are hashed to a node, and so on up to one root per
group.  The groups' roots form one more tree, whose root stands for the whole
dataset.

The inner nodes are stored as rows that name their parent.  To check rows, a
recursive query climbs from each leaf to the root: it appends the siblings on
its way and folds the row's present hash with them.  Leaves under one parent
have the same way from there on, so they climb in one row.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.order import with_positions
from cohortlake.operators.joins import lookup_join

# Neighbours that are hashed together.
FANOUT = 8
# Columns of a leaf, in order, and the column that groups them.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
GROUP = "lang"
# Nodes near the root, where all rows meet, are broadcast to the climbing rows, at
# most this many; the others are joined by a shuffle.
BROADCAST_NODES = 30_000
# Number of the tree over the groups' roots, and the height at which it begins.
_TOP, _TOP_HEIGHT = -1, 100
# Spark's limit on the rows of a recursive query.
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def row_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """SHA-256 over the columns: '-' for null, otherwise the UTF-8 length, ':' and the value."""
    parts = [F.col(f"`{name}`").cast("string") for name in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def _run(position: Column) -> Column:
    return F.call_function("div", position, F.lit(FANOUT))


def _name(height: int, tree: Column, run: Column) -> Column:
    return F.concat_ws("/", F.lit(height), tree, run)


class Manifest:
    """A written manifest: ``leaves``, the ``trees`` of its groups, ``nodes`` and the ``root``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.leaves = spark.read.parquet(os.path.join(path, "leaves"))
        self.trees = spark.read.parquet(os.path.join(path, "trees"))
        self.nodes = spark.read.parquet(os.path.join(path, "nodes"))
        top = spark.read.parquet(os.path.join(path, "root")).collect()
        self.root: str | None = top[0]["digest"] if top else None

    @classmethod
    def write(cls, docs: DataFrame, path: str, columns: Sequence[str] = LEAF_COLUMNS, group: str = GROUP) -> Manifest:
        """Write the manifest of ``docs``, which needs doc_id and the given columns.

        Leaves ascend by doc_id, null first, and rows that share an id by their
        hash; groups ascend bytewise, null first.  An empty table has no nodes
        and no root.  ``path`` is a new folder shared by all executors.
        """
        spark = docs.sparkSession
        hashed = docs.select("doc_id", F.col(f"`{group}`").alias("label"), row_digest(columns).alias("digest"))
        hashed.write.parquet(os.path.join(path, "hashes"))
        hashed = spark.read.parquet(os.path.join(path, "hashes"))
        placed = with_positions(hashed, ["label"], [F.asc("doc_id"), F.asc("digest")], os.path.join(path, "sorted_leaves"))
        sizes = hashed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        with_positions(sizes, [], [F.asc("label")], os.path.join(path, "sorted_labels"), "tree").write.parquet(os.path.join(path, "labels"))
        labels = spark.read.parquet(os.path.join(path, "labels"))
        leaves = lookup_join(placed, labels, ["label"], null_safe=True, salt_by=["doc_id", "digest"]).drop("label")
        leaves.write.parquet(os.path.join(path, "leaves"))

        groups, longest = labels.agg(F.count(F.lit(1)), F.max("n")).collect()[0]
        current = spark.read.parquet(os.path.join(path, "leaves")).select("tree", "n", "position", "digest")
        roots = _build(current, longest or 0, groups, os.path.join(path, "nodes"))
        roots.write.parquet(os.path.join(path, "trees"))
        top = spark.read.parquet(os.path.join(path, "trees")).select(
            F.lit(_TOP).cast("long").alias("tree"), F.lit(groups).cast("long").alias("n"), F.col("tree").alias("position"), "digest"
        )
        _build(top, groups, 0, os.path.join(path, "nodes"), _TOP_HEIGHT).write.parquet(os.path.join(path, "root"))
        return cls(spark, path)

    def verify(self, docs: DataFrame, folder: str, columns: Sequence[str] = LEAF_COLUMNS) -> DataFrame:
        """Check the rows that ``docs`` holds now against the manifest.

        One row per leaf: doc_id, leaf, subroot (of its group) and root as they
        are in the manifest, proof_sha256 (over all siblings on the way up),
        folded_root (from the row's present hash and the siblings; null if the
        row is gone) and verified (folded_root is the root).  Rows that share an
        id are compared in order of their hashes.  ``folder`` is a new folder
        shared by all executors.
        """
        spark = docs.sparkSession
        now = docs.select("doc_id", row_digest(columns).alias("digest"))
        same_id = Window.partitionBy("doc_id").orderBy("digest")
        then, now = (rows.withColumn("copy", F.row_number().over(same_id)) for rows in (self.leaves, now))
        now = now.select(F.col("doc_id").alias("now_id"), F.col("copy").alias("now_copy"), F.col("digest").alias("now"))
        both = then.join(now, F.col("doc_id").eqNullSafe(F.col("now_id")) & (F.col("copy") == F.col("now_copy")), "left")

        starts_path = os.path.join(folder, "starts")
        members = F.sort_array(F.collect_list(F.struct("position", "doc_id", F.col("digest").alias("leaf"), "now")))
        runs = both.groupBy("tree", "n", _run(F.col("position")).alias("run")).agg(members.alias("members"))
        siblings = "transform(members, (x, j) -> if(j = i, {own}, x.leaf))"
        folded = f"sha2(array_join({siblings.format(own='m.now')}, ''), 256)"
        groups = self.trees.count()
        up, place = _parent(0, groups)
        runs.select(
            _name(0, F.col("tree"), F.col("run")).alias("start"),
            "tree",
            "members",
            F.expr(f"transform(members, (m, i) -> case when m.now is null then null when n = 1 then m.now else {folded} end)").alias("folds"),
            up.alias("up"),
            place.alias("place"),
        ).write.parquet(starts_path)
        starts = spark.read.parquet(starts_path)
        arrived = _climb_to_root(starts, self.nodes, folder).withColumnRenamed("start", "arrived")

        own = siblings.format(own="''")
        rows = (
            starts.drop("folds", "up", "place")
            .join(arrived, F.col("start") == F.col("arrived"))
            .selectExpr("tree", "siblings", "folds", "members", "posexplode(members) as (i, member)")
            .selectExpr(
                "tree",
                "member.doc_id as doc_id",
                "member.leaf as leaf",
                f"sha2(concat(array_join({own}, ''), lower(hex(siblings))), 256) as proof_sha256",
                "folds[i] as folded_root",
            )
        )
        subroots = self.trees.select("tree", F.col("digest").alias("subroot"))
        root = F.lit(self.root).cast("string")
        return lookup_join(rows, subroots, ["tree"], salt_by=["leaf"]).select(
            "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")
        )


def _parent(height: int, groups: int) -> tuple[Column, Column]:
    """The node above ``run`` of a tree with ``n`` nodes below ``height``, and the place in it.

    Above the last node of a group's tree lies the tree over all ``groups``;
    the root has no parent.
    """
    tree, run = F.col("tree"), F.col("run")
    last, above = F.col("n") <= FANOUT, F.lit(_TOP).cast("long")
    top = F.when((tree != _TOP) & (F.lit(groups) > 1), _name(_TOP_HEIGHT, above, _run(tree)))
    up = F.when(last, top).otherwise(_name(height + 1, tree, _run(run)))
    return up, F.when(last, F.pmod(tree, F.lit(FANOUT))).otherwise(F.pmod(run, F.lit(FANOUT))).cast("int")


def _build(nodes: DataFrame, longest: int, groups: int, path: str, height: int = 0) -> DataFrame:
    """Add the inner nodes above ``nodes`` (tree, n, position, digest) to ``path``,
    from ``height`` up; returns each tree's root (tree, digest).

    ``longest`` is the largest number of nodes in a tree.  A node row has its
    name, that of its parent, its place there and the hashes of its children.
    """
    spark = nodes.sparkSession
    roots = nodes.filter("n = 1").select("tree", "digest")
    while True:
        up, place = _parent(height, groups)
        runs = nodes.filter("n > 1").groupBy("tree", "n", _run(F.col("position")).alias("run"))
        children = F.transform(F.sort_array(F.collect_list(F.struct("position", "digest"))), lambda c: c["digest"])
        named = runs.agg(children.alias("children")).select(
            _name(height, F.col("tree"), F.col("run")).alias("node"), up.alias("parent"), place.alias("place"), "children", "tree", "n", "run"
        )
        written = os.path.join(path, f"height={height}")
        named.write.parquet(written)
        nodes = spark.read.parquet(written).select(
            "tree",
            _run(F.col("n") + FANOUT - 1).alias("n"),
            F.col("run").alias("position"),
            F.sha2(F.array_join("children", ""), 256).alias("digest"),
        )
        roots = roots.unionByName(nodes.filter("n = 1").select("tree", "digest"))
        longest, height = -(-longest // FANOUT), height + 1
        if longest <= 1:
            return roots


def _climb_to_root(starts: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """Climb from all ``starts`` (start, folds, up, place) to the root.

    Returns start, folds (one root for each leaf) and siblings (the bytes of all
    hashes beside the way, from below to above, left to right).
    """
    room, near = BROADCAST_NODES, 2 * _TOP_HEIGHT
    for height, count in sorted(((r["height"], r["count"]) for r in nodes.groupBy("height").count().collect()), reverse=True):
        room -= count
        if room < 0:
            break
        near = height
    low = starts.select("start", "folds", "up", "place", F.unhex(F.lit("")).alias("siblings"))
    if near > 1:  # no row looks for a node at height 0, where all begin
        low = _climb(low, nodes.filter((F.col("height") > 0) & (F.col("height") < near)), near, os.path.join(folder, "climbed_low"))
    return _climb(low, F.broadcast(nodes.filter(F.col("height") >= near)), 2 * _TOP_HEIGHT, os.path.join(folder, "climbed"))


def _climb(starts: DataFrame, nodes: DataFrame, height: int, path: str) -> DataFrame:
    """Climb through ``nodes`` until the next one is at ``height`` or there is none;
    the rows are written to ``path``, a new folder, and read back."""
    spark = starts.sparkSession
    before, after = "array_join(slice(n.children, 1, c.place), '')", "array_join(slice(n.children, c.place + 2, size(n.children)), '')"
    query = f"""
        with recursive climb (start, folds, up, place, siblings) as (
            select start, folds, up, place, siblings from {{starts}}
            union all
            select c.start, transform(c.folds, f -> sha2(concat({before}, f, {after}), 256)), n.parent, n.place,
                   concat(c.siblings, unhex({before}), unhex({after}))
            from climb c join {{nodes}} n on n.node = c.up
        )
        select * from climb where up is null or cast(split_part(up, '/', 1) as int) >= {height}
    """
    limit = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, -1)
    try:
        spark.sql(query, starts=starts, nodes=nodes).write.parquet(path)
    finally:
        spark.conf.unset(_ROW_LIMIT) if limit is None else spark.conf.set(_ROW_LIMIT, limit)
    return spark.read.parquet(path)
