"""Merkle manifests of a dataset: one digest for all rows, and a short proof for each row.

Rows are leaves of one tree per group (such as a language). In every tree runs of eight
neighbouring nodes are hashed into their parent until one node, the group's subroot, remains;
a tree over the subroots gives the root. With the digests beside its way up, a row can be
checked against the root alone.

Trees are grown level by level with one grouping each. Proofs come from pointer jumping: a
node first knows its parent and the siblings it is hashed with. Each self-join replaces its
pointer by that of the node it points to and appends that node's siblings, so the distance
covered doubles, and a tree of any height takes a few joins. Only the nodes above the leaves
are joined that way; each leaf takes its parent's finished way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnlens.llm.frames import small, stored

#: Neighbouring nodes that are hashed into one parent.
ARITY = 8
#: Nodes near the root carry up to about 2 KB of digests each; more than these are joined by a shuffle.
BROADCAST_NODES = 20_000

#: Tree number of the tree over the subroots.
TOP = -1
STEP = "struct<place:int,siblings:binary>"


def row_digest(*values: Column) -> Column:
    """SHA-256 in hex of several values, each written as its length in bytes, a colon and itself, or ``-`` if null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[written(v) for v in values]), 256)


def joined_digest(digests: Column) -> Column:
    """Digest, as bytes, of an array of digests written in hex one after the other."""
    return F.unhex(F.sha2(F.array_join(F.transform(digests, lambda d: F.lower(F.hex(d))), ""), 256))


def siblings(members: Column, place: Column) -> Column:
    """The digests of an array of nodes but the one at ``place``, one after the other."""
    others = F.filter(members, lambda _, i: i != place)
    return F.aggregate(others, F.lit(b""), lambda all_, m: F.concat(all_, m["digest"]))


def placed(rows: DataFrame) -> DataFrame:
    """Add ``at``, each row's place within its ``tree`` by ``position`` and digest.

    Rows are dealt by ranges, numbered where they lie and shifted by the sizes of the ranges
    before, so no task ever sees a whole tree. Rows equal in both may swap places, which
    changes no digest.
    """
    order = [F.col("tree"), F.col("position").asc_nulls_first(), F.col("digest")]
    dealt = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("row", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("row", 33)
    parts = dealt.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("tree").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    shifts = stored(parts.select("tree", "part", (before - F.col("first")).alias("shift")), "manifest-shifts")
    return (dealt.withColumn("part", part).join(small(shifts), ["tree", "part"])
            .withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift", "position"))


def grown(nodes: DataFrame) -> DataFrame:
    """Hash runs of neighbours (tree, at, digest, n_nodes) into parents, which keep their ``members`` in order.

    The only node of a tree stays as it is.
    """
    columns = [c for c in nodes.columns if c not in ("tree", "n_nodes")]
    runs = nodes.groupBy("tree", F.floor(F.col("at") / ARITY).alias("parent")).agg(
        F.sort_array(F.collect_list(F.struct("at", *[c for c in columns if c != "at"]))).alias("members"),
        F.first("n_nodes").alias("n_members"))
    return runs.select("tree", F.col("parent").alias("at"), "members", "n_members",
                       F.ceil(F.col("n_members") / ARITY).alias("n_nodes"),
                       F.when(F.col("n_members") > 1, joined_digest(F.col("members.digest")))
                       .otherwise(F.col("members")[0]["digest"]).alias("digest"))


def node(tree: Column, level: Column | int, at: Column) -> Column:
    level = F.lit(level) if isinstance(level, int) else level
    return F.struct(tree.cast("int").alias("tree"), level.cast("int").alias("level"), at.cast("long").alias("at"))


def links(parents: DataFrame, level: int) -> DataFrame:
    """Pointer of each member of ``parents`` (nodes of ``level``) to its parent, with the siblings beside it."""
    one = parents.select("tree", "at", "members", "n_members", F.posexplode("members").alias("place", "member"))
    step = F.when(F.col("n_members") > 1, F.array(F.struct("place", siblings(F.col("members"), F.col("place")).alias("siblings"))))
    return one.select(node(F.col("tree"), level - 1, F.col("member.at")).alias("node"), node(F.col("tree"), level, F.col("at")).alias("up"),
                      F.coalesce(step, F.array().cast(f"array<{STEP}>")).alias("steps"))


def climb(nodes: DataFrame, level: int, largest: int) -> tuple[DataFrame, list[DataFrame], int]:
    """Grow all trees whose nodes of ``level`` are given until each is one node: those nodes, the links, the last level."""
    found = []
    while largest > 1:
        parents = stored(grown(nodes.select("tree", "at", "digest", "n_nodes")), "manifest-level")
        level, largest = level + 1, -(-largest // ARITY)
        found.append(links(parents, level))
        nodes = parents
    return nodes, found, level


def jumped(reach: DataFrame, height: int) -> DataFrame:
    """Follow pointers (node, up, steps) until all lead to the root, ``height`` links away at most."""
    distance = 1
    while distance < height:
        ahead = reach.where((F.col("node.tree") == TOP) | (F.col("node.level") > distance)).select(
            F.col("node").alias("up"), F.col("up").alias("further"), F.col("steps").alias("more"))
        reach = stored(reach.join(small(ahead, BROADCAST_NODES), "up", "left").select(
            "node", F.coalesce("further", "up").alias("up"),
            F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more")).alias("steps")), "manifest-reach")
        distance *= 2
    return reach


def with_proofs(rows: DataFrame, leaf: str, group: str, position: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with a hex digest in ``leaf``.

    Each value of ``group`` (null is one) has its own tree, with its rows in the order of
    ``position``, nulls first; trees stand in the order of the values' bytes, null first. A
    proof lists, from the leaf to the root, the node's place among its siblings and their
    digests. Columns of ``rows`` with the names of added ones are replaced. Without rows there is no root and
    the result is empty.
    """
    added = ("subroot", "root", "proof")
    rows = stored(rows.select(F.struct(*[rows[c] for c in rows.columns if c not in added]).alias("document"), rows[group].cast("string").alias("label"),
                              rows[position].alias("position"), F.unhex(rows[leaf]).alias("digest")), "manifest-leaves")
    trees = stored(rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_nodes")).withColumn(
        "tree", F.row_number().over(Window.orderBy(F.col("label").asc_nulls_first())) - 1), "manifest-trees")
    n_trees, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("n_nodes"), F.lit(0))).first()
    numbers = small(trees.withColumnRenamed("label", "tree_label"))
    leaves = placed(rows.join(numbers, F.col("label").eqNullSafe(F.col("tree_label"))).drop("label", "tree_label"))

    bottom = stored(grown(leaves), "manifest-runs")
    subroots, found, level = climb(bottom, 1, -(-largest // ARITY))
    subroots = stored(subroots.select("tree", "at", "digest"), "manifest-subroots")
    crown = subroots.select(F.lit(TOP).alias("tree"), F.col("tree").cast("long").alias("at"), "digest", F.lit(n_trees).cast("long").alias("n_nodes"))
    top, more, top_level = climb(crown, 0, n_trees)
    bridge = subroots.select(node(F.col("tree"), level, F.col("at")).alias("node"), node(F.lit(TOP), 0, F.col("tree")).alias("up"),
                             F.array().cast(f"array<{STEP}>").alias("steps"))
    reach = stored(reduce(DataFrame.unionByName, [*found, *more, bridge]), "manifest-links")
    reach = jumped(reach, level + top_level)

    ways = reach.where((F.col("node.level") == 1) & (F.col("node.tree") != TOP)).select(
        F.col("node.tree").alias("tree"), F.col("node.at").alias("at"), "steps")
    own = links_of_leaves(bottom).join(ways, ["tree", "at"])
    roots = subroots.select("tree", F.lower(F.hex("digest")).alias("subroot"))
    root = top.select(F.lower(F.hex("digest"))).first()
    return own.join(small(roots), "tree").select(
        "document.*", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"),
        F.concat("own", "steps").alias("proof"))


def links_of_leaves(bottom: DataFrame) -> DataFrame:
    """Every leaf's row with its first step, from the runs of leaves that keep their rows."""
    one = bottom.select("tree", "at", "members", "n_members", F.posexplode("members").alias("place", "member"))
    step = F.when(F.col("n_members") > 1, F.array(F.struct("place", siblings(F.col("members"), F.col("place")).alias("siblings"))))
    return one.select("tree", "at", F.col("member.document").alias("document"),
                      F.coalesce(step, F.array().cast(f"array<{STEP}>")).alias("own"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex of all digests of a proof, written in hex from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.lower(F.hex(s["siblings"]))), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and a proof lead to; it equals the manifest's if the row is unchanged."""
    def hashed(digest: Column, step: Column) -> Column:
        beside, cut = F.lower(F.hex(step["siblings"])), step["place"] * 64
        return F.sha2(F.concat(F.substr(beside, F.lit(1), cut), digest, F.substr(beside, cut + 1)), 256)

    return F.aggregate(proof, leaf, hashed)
