"""A Merkle manifest of a table: one digest for the whole, and for every row a proof that it belongs to it.

The leaves of a group (say, a language), in order, form a binary tree of sha256 digests; the groups' roots form
the tree above. No task holds a tree: leaves are numbered across partitions and cut into superblocks of 1,024.

1. Upwards, every superblock is reduced to its root; these roots are the nodes of the next, far smaller level.
2. Downwards, the nodes of a superblock are cogrouped with the one row that holds the outer nodes they need: the
   steps from the superblock's root to the root of all. Each group finishes the reduction inside the superblock,
   joins both parts of every proof, and folds the digests to check along it.

A proof is a list of steps. A step is the text to hash next, with ``:`` where the digest reached so far belongs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import broadcast_if_small, run_dir

LEVELS = 10
BLOCK = 1 << LEVELS
# Of the table that says where each partition's part of a group begins.
BROADCAST_ROWS = 100_000


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(*values: Column) -> Column:
    """The digest of a record: of each value ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def reduced(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels of digests above ``nodes``: up to one digest if these are the ``whole`` of a level, else all of a superblock's."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest_of("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def steps_up(levels: list[list[str]], at: int) -> list[str]:
    """The steps from node ``at`` of the lowest level to the digest at the top."""
    steps = []
    for level in levels[:-1]:
        steps.append(f"{level[at - 1]}:" if at % 2 else f":{level[at + 1]}" if at + 1 < len(level) else ":")
        at //= 2
    return steps


def fold(digest: str, steps: Iterable[str]) -> str:
    """The root that a leaf's digest leads to along its proof."""
    for step in steps:
        digest = digest_of(step.replace(":", digest))
    return digest


class _Tree:
    """The levels of one tree for each ``part`` of a table of nodes: ``part, place, many, node``, more at the lowest."""

    def __init__(self, nodes: DataFrame, settled: Callable[[DataFrame], DataFrame]):
        self.settled, self.levels = settled, [nodes]
        while not self.levels[-1].where("many > 1").isEmpty():
            self.levels.append(settled(self._superblock_roots(self.levels[-1])))

    @property
    def roots(self) -> DataFrame:
        """``part, node``: the root of every part."""
        return self.levels[-1].select("part", "node")

    @staticmethod
    def _superblock_roots(nodes: DataFrame) -> DataFrame:
        def root(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("place")
            part, place, many = (int(rows[c].iloc[0]) for c in ("part", "place", "many"))
            top = reduced(rows["node"].tolist(), many <= BLOCK)[-1][0]
            return pd.DataFrame({"part": [part], "place": [place // BLOCK], "many": [-(-many // BLOCK)], "node": [top]})

        slim = nodes.select("part", "place", "many", "node")
        return slim.groupBy("part", F.shiftright("place", LEVELS)).applyInPandas(root, "part bigint, place bigint, many bigint, node string")

    def proofs(self, outer: DataFrame) -> DataFrame:
        """The lowest nodes, with their other columns, ``proof``, and ``folded_root``: what ``claim`` leads to along it.

        ``outer`` has one row for every part: ``part, place`` (0), ``subroot`` and ``proof``, the steps from the
        part's root onward. A null ``claim`` counts as the node itself.
        """
        for nodes in reversed(self.levels[1:-1]):
            outer = self.settled(self._joined(nodes.withColumn("claim", F.lit(None).cast("string")), outer).drop("many", "claim", "node", "folded_root"))
        return self._joined(self.levels[0], outer)

    @staticmethod
    def _joined(nodes: DataFrame, outer: DataFrame) -> DataFrame:
        def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("place").reset_index(drop=True)
            levels = reduced(rows["node"].tolist(), int(rows["many"].iloc[0]) <= BLOCK)
            onward = list(above["proof"].iloc[0])
            proofs = [steps_up(levels, i) + onward for i in range(len(rows))]
            claims = rows["claim"].where(rows["claim"].notna(), rows["node"])
            folded = [fold(claim, steps) for claim, steps in zip(claims, proofs, strict=True)]
            return rows.assign(subroot=above["subroot"].iloc[0], proof=proofs, folded_root=folded)

        kinds = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
        blocks = nodes.groupBy("part", F.shiftright("place", LEVELS)).cogroup(outer.groupBy("part", "place"))
        return blocks.applyInPandas(join, f"{kinds}, subroot string, proof array<string>, folded_root string")


def _numbered(rows: DataFrame, order: list[str], settled: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows numbered from 0 within their ``label``, by ``order``, as ``place``; ``many`` is the label's number of rows.

    ``part`` is a number for the label; labels in order have growing numbers. The rows are sorted across
    partitions, and only a count for each label and partition is gathered.
    """
    dealt = rows.repartitionByRange("label", *order).sortWithinPartitions("label", *order)
    dealt = settled(dealt.withColumn("row", F.monotonically_increasing_id()))
    # The row ids of a partition are consecutive, and those of later partitions are higher.
    stretch = F.shiftright("row", 33)
    counts = settled(dealt.groupBy("label", stretch.alias("stretch")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy("label")
    earlier = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("label").alias("_label"), F.col("stretch").alias("_stretch"), F.min("first").over(whole).alias("part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_shift"), F.sum("n").over(whole).alias("many"),
    )
    same = dealt["label"].eqNullSafe(F.col("_label")) & (stretch == F.col("_stretch"))
    placed = dealt.join(broadcast_if_small(starts, BROADCAST_ROWS), same).withColumn("place", F.col("row") + F.col("_shift"))
    return settled(placed.drop("label", "row", "_label", "_stretch", "_shift"))


def prove(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf: str = "leaf", claim: str | None = None) -> DataFrame:
    """The Merkle tree over the digests in the column ``leaf``, and every row's proof.

    Rows of a group are ordered by id, groups by their text, null first. Every two neighbouring nodes become the
    digest of both, a last one without a partner its own digest, until one is left; a group's only leaf is its
    root. The groups' roots are joined likewise.

    Returns one row per row of ``leaves``: id, ``leaf``, ``subroot`` (its group's), ``root``, ``proof`` (the steps
    from leaf to root), ``folded_root`` (what the digest in the column ``claim`` leads to along the proof) and
    ``verified``: whether that is the root. Without a claim, or where it is null, the leaf is folded. Rows with one
    id are ordered by their digests, and null ids come first. An empty table has no rows. Other columns are ignored.
    """
    folder = run_dir(leaves.sparkSession, "merkle")
    tables = count()

    def settled(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(tables)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    claimed = F.lit(None).cast("string") if claim is None else F.nullif(F.col(claim), F.col(leaf))
    rows = leaves.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("label"), F.col(leaf).alias("node"), claimed.alias("claim"))
    groups = _Tree(_numbered(settled(rows), ["id", "node"], settled), settled)
    nothing = F.lit(None).cast("string")
    tops = groups.roots.select(F.col("part").alias("group"), "node", nothing.alias("label"), nothing.alias("claim"))
    tree = _Tree(_numbered(tops, ["group"], settled), settled)
    root = tree.roots.first()
    steps = tree.proofs(tree.roots.select("part", F.lit(0).cast("bigint").alias("place"), F.col("node").alias("subroot"), F.array().cast("array<string>").alias("proof")))
    outer = settled(steps.select(F.col("group").alias("part"), F.lit(0).cast("bigint").alias("place"), F.col("node").alias("subroot"), "proof"))
    root_digest = F.lit(root["node"] if root else None).cast("string")
    return groups.proofs(outer).select(
        F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", root_digest.alias("root"), "proof", "folded_root",
        (F.col("folded_root") == root_digest).alias("verified"),
    )


def proof_digest(proof: Column) -> Column:
    """The digest of all other digests that a proof names, from leaf to root and left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(":"), F.lit("")), 256)
