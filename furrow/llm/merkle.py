"""A dataset manifest as a Merkle tree: one root for all rows, and a short proof for every row.

Every group of rows (say, a source) has a tree whose parents hash up to 16
children in order; the groups' subroots are the leaves of the tree above them.
A changed row is checked against the root without its neighbours' contents: a
parent keeps a copy of its hash state from before each child, so folding a
replaced child resumes at that state and reads only the siblings to its right.

Spark cuts the trees into subtrees of 4096 leaves (three levels).  A task
hashes one subtree at a time, so neither a large group nor the root's level
ever lies in one task.  A subtree's path, the siblings above it, is worked out
once and serves all its leaves.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import col
from furrow.functions.joins import join_null_safe
from furrow.functions.ordinal import with_global_row_number
from furrow.session import saved

CHILDREN = 16
LEVELS = 3
DIGEST = 64  # characters of a digest in hex
PATH = "path array<struct<left: string, right: string>>"


def row_hash(values: list[Column]) -> Column:
    """SHA-256 in hex of a row's values: ``-`` for null, else the length in bytes, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


class Parent:
    """The hash of up to 16 digests, with its state from before each of them."""

    def __init__(self, children: list[bytes]):
        state = hashlib.sha256()
        self.before = []
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.children = b"".join(children)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        """The digests to the left and to the right of a child."""
        return self.children[:DIGEST * slot], self.children[DIGEST * (slot + 1):]


def resume(state, replacement: bytes, right: bytes) -> bytes:
    """The parent's digest once the child after ``state`` is replaced."""
    state = state.copy()
    state.update(replacement)
    state.update(right)
    return state.hexdigest().encode()


def grow(digests: list[bytes], inner: bool, height: int) -> tuple[list[list[Parent]], bytes]:
    """The parents of a subtree, level by level, and its top digest.

    A subtree ``inner`` to a larger tree always has ``height`` levels, even over
    few leaves; a tree of its own ends as soon as one node remains.
    """
    levels = []
    while len(levels) < height if inner else len(digests) > 1:
        levels.append([Parent(digests[i:i + CHILDREN]) for i in range(0, len(digests), CHILDREN)])
        digests = [p.digest for p in levels[-1]]
    return levels, digests[0]


def _digests(nodes: pa.Table, height: int) -> tuple[pa.Table, list[bytes], bool]:
    """The nodes of a subtree in order, their digests, and whether the subtree is part of a larger tree."""
    nodes = nodes.sort_by("_at")
    return nodes, [d.encode() for d in nodes["_digest"].to_pylist()], nodes["_size"][0].as_py() > CHILDREN ** height


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """One node for each subtree of ``nodes`` (``_tree, _at, _size, _digest``), in the same form."""
    def top(table: pa.Table) -> pa.Table:
        table, digests, inner = _digests(table, height)
        at, size = table["_at"][0].as_py(), table["_size"][0].as_py()
        return pa.table({"_tree": table["_tree"][:1], "_at": [at // CHILDREN ** height], "_size": [-(-size // CHILDREN ** height)], "_digest": [grow(digests, inner, height)[1].decode()]})

    nodes = nodes.select("_tree", "_at", "_size", "_digest")
    return saved(nodes.groupBy("_tree", _subtree(height)).applyInArrow(top, "_tree long, _at long, _size long, _digest string"), "subtree-digests")


def _subtree(height: int) -> Column:
    return F.floor(F.col("_at") / CHILDREN ** height).alias("_subtree")


def _paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Each node's siblings on the way to the root, from the paths of the subtrees' own nodes one round up (``above``)."""
    def descend(table: pa.Table, top: pa.Table) -> pa.Table:
        table, digests, inner = _digests(table, height)
        levels, _ = grow(digests, inner, height)
        outer, found = top["path"][0].as_py(), []
        for place in range(len(digests)):
            own = []
            for parents in levels:
                left, right = parents[place // CHILDREN].siblings(place % CHILDREN)
                own.append({"left": left.decode(), "right": right.decode()})
                place //= CHILDREN
            found.append(own + outer)
        paths = pa.array(found, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        return pa.table({"_tree": table["_tree"], "_at": table["_at"], "path": paths})

    return nodes.select("_tree", "_at", "_size", "_digest").groupBy("_tree", _subtree(height)) \
        .cogroup(above.groupBy("_tree", F.col("_at").alias("_subtree"))).applyInArrow(descend, f"_tree long, _at long, {PATH}")


def _rounds(nodes: DataFrame, largest: int, height: int) -> list[DataFrame]:
    """``nodes`` and the tops of their subtrees, again and again, until the ``largest`` tree has one node."""
    rounds = [nodes]
    while largest > 1:
        rounds.append(_tops(rounds[-1], height))
        largest = -(-largest // CHILDREN ** height)
    return rounds


def build_manifest(rows: DataFrame, group_col: str, order_cols: list[str], leaf_col: str, height: int = LEVELS) -> tuple[DataFrame, DataFrame]:
    """The trees over the digests in ``leaf_col``: the rows with their places, and the subtrees with their paths.

    Groups are ordered by ``group_col`` with null first, rows in a group by
    ``order_cols`` and then by digest, so repeated rows are leaves of their
    own.  The first result holds each row as ``row`` and the place of its leaf;
    the second has one row for every 4096 leaves with ``subroot``, ``root`` and
    the siblings above the subtree.  :func:`fold` takes both, and the same
    ``height`` of subtrees in levels.  An empty table has no subtrees and no
    root.
    """
    order = [f"_order_{i}" for i in range(len(order_cols))]
    named = rows.select(F.struct(*[col(c) for c in rows.columns]).alias("row"), col(group_col).alias("_group"), col(leaf_col).alias("_digest"),
                        *[col(c).alias(o) for c, o in zip(order_cols, order)])
    placed = with_global_row_number(named, [F.col(c) for c in ("_group", *order, "_digest")], "_place").drop(*order)
    spans = placed.groupBy("_group").agg(F.min("_place").alias("_start"), F.count(F.lit(1)).alias("_size"))
    groups = with_global_row_number(spans, [F.col("_group")], "_tree")
    leaves = join_null_safe(placed, groups, ["_group"]).withColumn("_at", F.col("_place") - F.col("_start")).drop("_place", "_start", "_group")

    totals = groups.agg(F.count(F.lit(1)).alias("groups"), F.max("_size").alias("largest")).first()
    rounds = _rounds(leaves, totals["largest"] or 0, height)
    subroots = rounds[-1].select(F.lit(0).cast("long").alias("_tree"), F.col("_tree").alias("_at"), F.lit(totals["groups"]).cast("long").alias("_size"), "_digest")
    upper = _rounds(subroots, totals["groups"], height)
    root = upper[-1].first()

    paths = upper[-1].select("_tree", "_at", F.array().cast(PATH.split(" ", 1)[1]).alias("path"))
    for nodes in reversed(upper[:-1]):
        paths = _paths(nodes, paths, height)
    paths = paths.select(F.col("_at").alias("_tree"), F.lit(0).cast("long").alias("_at"), "path")
    for nodes in reversed(rounds[1:-1]):
        paths = _paths(nodes, paths, height)
    tops = subroots.select(F.col("_at").alias("_tree"), F.col("_digest").alias("subroot"))
    return leaves, saved(paths.join(tops, "_tree").withColumn("root", F.lit(root and root["_digest"]).cast("string")), "manifest-paths")


def fold(leaves: DataFrame, subtrees: DataFrame, replacement_col: str, height: int = LEVELS) -> DataFrame:
    """Put ``replacement_col`` in the place of each leaf in turn and work out the root again.

    Returns the rows with ``subroot`` and ``root`` as they were built,
    ``proof_sha256`` (the hash of the leaf's siblings from the bottom to the
    root, left to right) and ``folded_root``; columns of the rows that have
    these names are replaced.  A row is unchanged exactly if ``folded_root``
    equals ``root``.
    """
    added = ["subroot", "root", "proof_sha256", "folded_root"]

    def check(table: pa.Table, top: pa.Table) -> pa.Table:
        table, digests, inner = _digests(table, height)
        levels, _ = grow(digests, inner, height)
        outer = [(s["left"].encode(), s["right"].encode()) for s in top["path"][0].as_py()]
        above = b"".join(left + right for left, right in outer)
        outer = [(hashlib.sha256(left), right) for left, right in outer]
        proofs, roots = [], []
        for place, digest in enumerate(table["_replacement"].to_pylist()):
            digest, proof = digest.encode(), hashlib.sha256()
            for parents in levels:
                parent, slot = parents[place // CHILDREN], place % CHILDREN
                left, right = parent.siblings(slot)
                proof.update(left + right)
                digest = resume(parent.before[slot], digest, right)
                place //= CHILDREN
            proof.update(above)
            for state, right in outer:
                digest = resume(state, digest, right)
            proofs.append(proof.hexdigest())
            roots.append(digest.decode())
        same = [pa.array([top[c][0].as_py()] * len(roots), pa.string()) for c in added[:2]]
        return pa.table([table["row"], *same, pa.array(proofs), pa.array(roots)], ["row", *added])

    schema = leaves.select("row").schema
    for name in added:
        schema = schema.add(name, "string")
    replaced = leaves.withColumn("_replacement", F.col("row")[replacement_col]).groupBy("_tree", _subtree(height))
    folded = replaced.cogroup(subtrees.groupBy("_tree", F.col("_at").alias("_subtree"))).applyInArrow(check, schema)
    kept = [f for f in leaves.schema["row"].dataType.names if f.lower() not in added]
    return folded.select(*[F.col("row")[f].alias(f) for f in kept], *added)
