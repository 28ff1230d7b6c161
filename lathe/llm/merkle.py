"""Proofs that rows of a table are unchanged: a hash tree over the table, climbed by a recursive query.

Rows are leaves.  In each group every three neighbouring nodes become their hash
until one is left; the groups' last nodes are joined to the root in the same way.
The tree is stored as rows that name their parent.  A row's proof holds the other
nodes of each run on its way up; with them anyone who has the root can check the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.llm.common import same, stored

RUN = 3
#: Levels that one stored row leads up.  A row of the recursive query is written once
#: for each step, with all siblings so far, so longer steps write less.
STRIDE = 6
BLOCK = RUN**STRIDE

#: Ascends from every leaf to the root.  ``path`` holds the siblings before and after a node
#: for each level up to the named parent; ``found`` is the leaf's hash as it is now.
CLIMB = """
WITH RECURSIVE climb (row, leaf, subroot, node, folded, proof) AS (
    SELECT row, leaf, CAST(NULL AS STRING), parent,
        aggregate(path, found, (h, s) -> sha2(concat(lower(hex(s.before)), h, lower(hex(s.after))), 256)),
        aggregate(path, CAST('' AS BINARY), (p, s) -> concat(p, s.before, s.after))
    FROM {leaves}
    UNION ALL
    SELECT c.row, c.leaf, coalesce(c.subroot, n.subroot), n.parent,
        aggregate(n.path, c.folded, (h, s) -> sha2(concat(lower(hex(s.before)), h, lower(hex(s.after))), 256)),
        aggregate(n.path, c.proof, (p, s) -> concat(p, s.before, s.after))
    FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT row.*, leaf, subroot, folded AS folded_root, sha2(lower(hex(proof)), 256) AS proof_sha256 FROM climb WHERE node IS NULL
"""
#: Spark ends a recursive query beyond a million rows; this one has a few for each leaf.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_digest(values: Sequence[Column]) -> Column:
    """Hash of a row's values, each with its length in UTF-8 bytes; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def with_places(leaves: DataFrame, group: str, order: Sequence[str]) -> tuple[DataFrame, int, int]:
    """Add ``group_no`` (rank of the group, null first), ``total`` (its rows) and ``position`` (place in it by ``order``).

    Also returns the size of the largest group and the number of groups.

    The table is dealt out by ranges of group and order, so a large group is
    numbered by many tasks; a range starts where the ranges before it end.
    """
    ranges = stored(leaves.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()), "merkle-ranges")
    of_group = Window.partitionBy(group)
    parts = stored(ranges.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(group).alias("_group"), F.col("_range").alias("_part"),
        F.coalesce(F.sum("_n").over(of_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_n").over(of_group).alias("total"), F.min("_range").over(of_group).alias("_first")), "merkle-parts")
    firsts = parts.filter("_part = _first")
    # One row for each range, so this window is as small as the number of tasks.
    before = firsts.groupBy("_first").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("_first").alias("_at"), F.coalesce(F.sum("_n").over(Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    numbers = firsts.join(before, F.col("_first") == F.col("_at")).select(
        F.col("_group").alias("_of"), (F.col("_before") + F.row_number().over(Window.partitionBy("_first").orderBy("_group")) - 1).alias("group_no"))
    parts = stored(parts.join(numbers, same([F.col("_group")], [F.col("_of")])).drop("_of"), "merkle-numbered")
    size = parts.agg(F.coalesce(F.max("total"), F.lit(0)).alias("largest"), F.coalesce(F.max("group_no") + 1, F.lit(0)).alias("groups")).first()
    joined = ranges.join(parts, same([F.col(group), F.col("_range")], [F.col("_group"), F.col("_part")]))
    inside = Window.partitionBy("group_no", "_range").orderBy(*order)
    placed = joined.select(*leaves.columns, "group_no", "total", (F.col("_start") + F.row_number().over(inside) - 1).alias("position"))
    return placed, size["largest"], size["groups"]


def risen(nodes: DataFrame, name: str) -> DataFrame:
    """``nodes`` (group_no, total, position, digest, row) with ``path`` and ``block``, the way up STRIDE levels.

    ``top`` is the hash at the end of that way, given once for each block.
    """
    block = F.floor(F.col("position") / BLOCK)
    level = nodes.groupBy("group_no", "total", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("members"))
    level = level.withColumn("_0", F.transform("members", lambda m: m["digest"]))
    for i in range(STRIDE):
        below = F.col(f"_{i}")
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / RUN).cast("int")), lambda r: F.sha2(F.array_join(F.slice(below, r * RUN + 1, RUN), ""), 256))
        level = level.withColumn(f"_{i + 1}", F.when(F.col("total") > RUN**i, runs).otherwise(below))

    def way(at: Column) -> Column:
        steps = []
        for i in range(STRIDE):
            here = F.floor(at / RUN**i).cast("int")
            inside = here % RUN
            steps.append(F.struct(F.unhex(F.array_join(F.slice(f"_{i}", here - inside + 1, inside), "")).alias("before"),
                                  F.unhex(F.array_join(F.slice(f"_{i}", here + 2, RUN - 1 - inside), "")).alias("after")))
        return F.slice(F.array(*steps), F.lit(1), sum((F.col("total") > RUN**i).cast("int") for i in range(STRIDE)))

    ways = F.transform("members", lambda m, at: F.struct(m["position"].alias("position"), m["digest"].alias("digest"), m["row"].alias("row"), way(at).alias("path"), at.alias("at")))
    rows = level.select("group_no", "total", "block", F.get(f"_{STRIDE}", F.lit(0)).alias("_top"), F.explode(ways).alias("_m"))
    return stored(rows.select("group_no", "total", "block", "_m.*", F.when(F.col("_m.at") == 0, F.col("_top")).alias("top")), name)


def ended(level: DataFrame) -> Column:
    """Whether the way up ends at the last node of the group."""
    return level["total"] <= BLOCK


def named(group: Column, height: int, position: Column) -> Column:
    return F.concat_ws("/", group, F.lit(height), position)


def tree(leaves: DataFrame, largest: int, groups: int) -> tuple[DataFrame, DataFrame, str]:
    """Leaves with their parents, all higher nodes with theirs, and the root.

    ``leaves`` has group_no, total, position, digest and row.  Each step of the
    loop joins 729 nodes to one, so ten billion leaves take four.
    """
    bottom, ends, nodes = None, [], []
    root, no_row = "", F.lit(None).cast("int").alias("row")
    for top_tree, largest in ((False, largest), (True, groups)):
        if top_tree:
            subroots = ends[0]
            for more in ends[1:]:
                subroots = subroots.unionByName(more)
            level = subroots.select(F.lit(-1).cast("bigint").alias("group_no"), F.lit(largest).cast("bigint").alias("total"), F.col("group_no").alias("position"), "digest", no_row)
        else:
            level = leaves
        height = 0
        while True:
            level = risen(level, f"merkle-{'top' if top_tree else 'level'}")
            up = F.lit(None).cast("string") if top_tree else named(F.lit(-1), 0, F.col("group_no"))
            linked = level.withColumn("parent", F.when(ended(level), up).otherwise(named(F.col("group_no"), height + 1, F.col("block"))))
            if top_tree or height:
                subroot = F.col("digest") if top_tree and not height else F.lit(None).cast("string")
                nodes.append(linked.select(named(F.col("group_no"), height, F.col("position")).alias("node"), "parent", "path", subroot.alias("subroot")))
            else:
                bottom = linked.select("row.*", F.col("digest").alias("leaf"), "path", "parent")
            tops = level.filter("top is not null")
            ends.append(tops.filter(ended(tops)).select("group_no", F.col("top").alias("digest")))
            if largest <= BLOCK:
                break
            level = tops.filter(~ended(tops)).select("group_no", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("position"), F.col("top").alias("digest"), no_row)
            largest, height = -(-largest // BLOCK), height + 1
        if top_tree:
            root = (tops.select("top").first() or [""])[0]
    every = nodes[0]
    for more in nodes[1:]:
        every = every.unionByName(more)
    return bottom, every, root


def verify(rows: DataFrame, group: str, order: str, leaf: str, found: str) -> DataFrame:
    """Build the tree over ``leaf`` and fold each row's ``found`` hash up to the root with its stored siblings.

    ``leaf`` and ``found`` hold hashes of the row as it was listed and as it is
    now.  Returns the columns ``group`` and ``order`` with leaf, subroot, root,
    proof_sha256, folded_root and ``verified``: whether the row is unchanged.
    Groups and rows are ordered with null first; equal ones by their leaf.  An
    empty table gives no rows.
    """
    spark = rows.sparkSession
    narrow = stored(rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("leaf"), F.col(found).alias("found"),
                                F.monotonically_increasing_id().alias("id")), "merkle-leaves")
    placed, largest, groups = with_places(narrow, "group", ["order", "leaf", "id"])
    placed = placed.select("group_no", "total", "position", F.col("leaf").alias("digest"), F.struct("group", "order", "found").alias("row"))
    leaves, nodes, root = tree(placed, largest, groups)
    leaves = leaves.select(F.struct(F.col("group").alias(group), F.col("order").alias(order)).alias("row"), "leaf", "found", "path", "parent")
    limit = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = stored(spark.sql(CLIMB, leaves=leaves, nodes=stored(nodes, "merkle-nodes")), "merkle-proofs")
    finally:
        spark.conf.unset(ROW_LIMIT) if limit is None else spark.conf.set(ROW_LIMIT, limit)
    return climbed.select(group, order, "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
