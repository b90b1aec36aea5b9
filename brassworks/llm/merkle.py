"""A Merkle manifest of a dataset, written as an append log.

Every row is a leaf, and every source has a tree of its own; the trees' roots are the leaves of
one more tree. Sixteen consecutive nodes make a parent. A builder takes an aligned part of a
tree, 4,096 leaves or as many roots of such parts, and writes its nodes in the order in which
they are completed: children before their parent. In this order a node's place in the log
follows from the sizes of the subtrees before it alone, so the siblings that prove a leaf are
addressed by arithmetic, without links between nodes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brassworks.functions.joins import small_side
from brassworks.session import cut_lineage

BITS = 4
CHILDREN = 1 << BITS
BAND = 3  # levels that one builder adds

DIGEST_LETTERS = 64
ENDS = "struct<subroot: string, root: string>"
PROOF = "array<struct<place: int, others: string>>"
NODE = "tree string, level int, place long, leaves long, position long, digest binary"

#: The tree over the sources' roots; a source's own tree is named "" for null, else "+" and the source.
TOP = "*"


def leaf_digest(columns: Iterable[str | Column]) -> Column:
    """SHA-256 of some columns, as bytes.

    A value is written as the number of its UTF-8 bytes, a colon and the value as text, and null
    as a hyphen, so that different rows never give the same input.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root, in hexadecimal letters, that a leaf with this digest (bytes) and these siblings has."""
    def parent(own: Column, step: Column) -> Column:
        before = step["place"] * DIGEST_LETTERS
        left = F.substring(step["others"], F.lit(1), before)
        right = F.substring(step["others"], before + 1, F.length(step["others"]))
        return F.sha2(F.concat(left, own, right), 256)

    return F.aggregate(proof, F.lower(F.hex(digest)), parent)


def level_width(level: int, leaves: int) -> int:
    """Number of nodes on a level of a tree."""
    return -(-leaves >> BITS * level)


def log_positions(level: int, places: np.ndarray, leaves: int) -> np.ndarray:
    """Where the log of a tree holds the nodes at these places of a level, both counted from 0.

    A node is written right after the last leaf below it and that leaf's ancestors below the
    node. Before this leaf stand all earlier leaves and the parents that they completed.
    """
    last = np.minimum((places + 1) << BITS * level, leaves) - 1
    positions = np.full(len(last), level, dtype=np.int64)
    while last.any():
        positions += last
        last = last >> BITS
    return positions


def children_positions(level: int, place: int, leaves: int) -> np.ndarray:
    """Where the log of a tree holds the children of a node."""
    first = place << BITS
    return log_positions(level - 1, np.arange(first, min(first + CHILDREN, level_width(level - 1, leaves))), leaves)


def _complete(part: pa.Table) -> pa.Table:
    """All nodes of an aligned part of a tree, in the order of the log, from its lowest ones."""
    base = part["level"][0].as_py()
    part = part.sort_by("place").combine_chunks()
    leaves = part["leaves"][0].as_py()
    first = part["place"][0].as_py()
    digests = [part["digest"].to_pylist()]
    while len(digests) <= BAND and level_width(base + len(digests) - 1, leaves) > 1:
        letters = [d.hex() for d in digests[-1]]
        runs = ("".join(letters[i : i + CHILDREN]) for i in range(0, len(letters), CHILDREN))
        digests.append([sha256(run.encode()).digest() for run in runs])
    levels = np.repeat(np.arange(len(digests)), [len(d) for d in digests])
    places = np.concatenate([(first >> BITS * k) + np.arange(len(d)) for k, d in enumerate(digests)])
    positions = np.concatenate([log_positions(base + k, places[levels == k], leaves) for k in range(len(digests))])
    origin = pa.array(np.arange(len(levels)), mask=levels > 0)  # only the lowest nodes have a row behind them
    nodes = pa.table({
        "tree": pa.repeat(part["tree"][0], len(levels)),
        "level": pa.array(base + levels, pa.int32()),
        "place": places,
        "leaves": np.full(len(levels), leaves),
        "position": positions,
        "digest": pa.array([d for level in digests for d in level], pa.binary()),
        "row": part["row"].combine_chunks().take(origin),
    })
    return nodes.sort_by("position")


def _prove(part: pa.Table, above: pa.Table) -> pa.Table:
    """The proofs of a part's lowest nodes: their siblings in the part, then those ``above`` it."""
    part = part.sort_by("position").combine_chunks()
    base = pc.min(part["level"]).as_py()
    leaves = part["leaves"][0].as_py()
    log = part["position"].to_numpy()
    letters = [d.hex() for d in part["digest"].to_pylist()]
    lowest = part.filter(pc.equal(part["level"], base))
    places = lowest["place"].to_numpy()
    runs: dict[tuple[int, int], str] = {}
    levels = [k for k in range(BAND) if level_width(base + k, leaves) > 1]
    for k in levels:
        for parent in np.unique(places >> BITS * (k + 1)).tolist():
            found = np.searchsorted(log, children_positions(base + k + 1, parent, leaves))
            runs[k, parent] = "".join(letters[i] for i in found)
    upper = above["proof"][0].as_py()
    proofs = []
    for place in places.tolist():
        proof = []
        for k in levels:
            own = (place >> BITS * k) % CHILDREN
            run = runs[k, place >> BITS * (k + 1)]
            proof.append({"place": own, "others": run[: own * DIGEST_LETTERS] + run[(own + 1) * DIGEST_LETTERS :]})
        proofs.append(proof + upper)
    kind = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))
    return pa.table({
        "tree": lowest["tree"], "place": places, "digest": lowest["digest"], "row": lowest["row"], "proof": pa.array(proofs, kind),
        "ends": above["ends"].combine_chunks().take(pa.array(np.zeros(len(places), np.int64))),
    })


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its tree by ``order`` and the tree's number of ``leaves``.

    Rows are sorted across all tasks, so a tree with most of the rows is spread over many. Equal
    rows are told apart by where they were read.
    """
    order = ["tree", *order, "_read"]
    rows = rows.withColumn("_read", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = cut_lineage(rows.withColumns({"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    tree = Window.partitionBy("tree")
    tasks = rows.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        "tree", "_task", "_first", F.sum("_rows").over(tree).alias("leaves"),
        (F.sum("_rows").over(tree.orderBy("_task")) - F.col("_rows")).alias("_before"))
    placed = rows.join(small_side(tasks), ["tree", "_task"]).withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
    return placed.select("tree", F.lit(0).alias("level"), "place", "leaves", "digest", "row")


def _part(base: int) -> Column:
    """Number of the aligned part that a node belongs to, when parts start at level ``base``."""
    return F.expr(f"shiftright(place, {BITS} * ({base + BAND} - level))").alias("part")


@dataclass
class Forest:
    """Trees over numbered leaves, in bands of levels built one after the other.

    ``bands[k]`` holds the nodes of levels ``BAND * k`` to ``BAND * (k + 1)``; a band's highest
    nodes are also the lowest ones of the next.
    """

    bands: list[DataFrame]

    @classmethod
    def build(cls, leaves: DataFrame) -> Forest:
        """Build the trees over ``tree, level, place, leaves, digest, row``, the leaves being on level 0."""
        kind = dict(leaves.dtypes)["row"]
        largest = leaves.agg(F.max("leaves")).first()[0] or 0
        bands: list[DataFrame] = []
        while not bands or level_width(BAND * len(bands), largest) > 1:
            base = BAND * len(bands)
            if bands:
                leaves = bands[-1].filter((F.col("level") == base) & (F.col("leaves") > CHILDREN**base))
            nodes = leaves.groupBy("tree", _part(base)).applyInArrow(_complete, f"{NODE}, row {kind}")
            bands.append(cut_lineage(nodes))
        return cls(bands)

    def log(self) -> DataFrame:
        """Every node once: ``tree, level, place, leaves, position, digest, row``."""
        own = [band.filter(F.col("level") > BAND * k) if k else band for k, band in enumerate(self.bands)]
        return reduce(DataFrame.union, own)

    def roots(self) -> DataFrame:
        """The trees' highest nodes."""
        size = F.col("leaves").cast("double")
        return self.log().filter((size <= F.pow(F.lit(CHILDREN), "level")) & (size > F.pow(F.lit(CHILDREN), F.col("level") - 1)))

    def proofs(self, above: DataFrame) -> DataFrame:
        """``tree, place, digest, row, proof, ends`` of every leaf.

        ``above`` has ``tree, leaves``, the ``proof`` of the tree's own highest node, and the ``ends`` to be given to its leaves.
        """
        rows = None
        for k in reversed(range(len(self.bands))):
            base = BAND * k
            highest = (F.col("leaves") <= CHILDREN ** (base + BAND)) & (F.col("leaves") > (CHILDREN**base if k else 0))
            paths = above.filter(highest).select("tree", F.lit(0).cast("long").alias("part"), "proof", "ends")
            if rows is not None:
                paths = paths.union(rows.select("tree", F.col("place").alias("part"), "proof", "ends"))
            kind = dict(self.bands[k].dtypes)["row"]
            parts = self.bands[k].groupBy("tree", _part(base)).cogroup(paths.groupBy("tree", "part"))
            rows = parts.applyInArrow(_prove, f"tree string, place long, digest binary, row {kind}, proof {PROOF}, ends {ENDS}")
        return rows


@dataclass
class Manifest:
    """``sources`` has a tree over the rows of every source, ``top`` the tree over their roots."""

    sources: Forest
    top: Forest

    def log(self) -> DataFrame:
        """The nodes of all trees, to be written and kept: ``tree, position, level, digest``.

        Within a tree, positions give the order in which nodes were completed.
        """
        columns = ["tree", "position", "level", "digest"]
        return self.sources.log().select(*columns).union(self.top.log().select(*columns))

    def proofs(self) -> DataFrame:
        """Every row's way to the root: the columns of ``row``, then ``leaf, subroot, root, proof``.

        Digests are in hexadecimal letters. ``proof`` has one entry for each level: the node's place
        among its siblings, and the digests of the others in one text.
        """
        letters = F.lower(F.hex("digest"))
        nothing = F.lit(None).cast("string").alias("subroot")
        root = self.top.roots().select("tree", "leaves", F.expr(f"cast(array() as {PROOF})").alias("proof"),
                                       F.struct(nothing, letters.alias("root")).alias("ends"))
        subroots = self.top.proofs(root).select("row.*", "proof", F.struct(letters.alias("subroot"), "ends.root").alias("ends"))
        return self.sources.proofs(cut_lineage(subroots)).select("row.*", letters.alias("leaf"), "ends.*", "proof")


def build_manifest(table: DataFrame, columns: list[str], source_column: str, order_column: str, kept: dict[str, Column]) -> Manifest:
    """Build the trees over all rows of ``table``.

    A leaf is the digest of ``columns``. The leaves of a source follow ``order_column``, nulls
    first, and the sources their names in UTF-8, null first. ``kept`` names what is remembered of
    every row beside its digest; keep it short. Rows that repeat are leaves of their own. An empty
    table has no trees and no root.
    """
    source = F.col(source_column).cast("string")
    tree = F.coalesce(F.concat(F.lit("+"), source), F.lit(""))
    leaves = cut_lineage(table.select(tree.alias("tree"), F.col(order_column).alias("order"), leaf_digest(columns).alias("digest"),
                                      F.struct(*[c.alias(name) for name, c in kept.items()]).alias("row")))
    sources = Forest.build(_numbered(leaves, ["order", "digest"]))
    roots = sources.roots().select(F.lit(TOP).alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree", "leaves").alias("row"))
    return Manifest(sources, Forest.build(_numbered(roots, ["order"])))


DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def check_documents(docs: DataFrame, found_text: str = "text") -> DataFrame:
    """Prove every document of a manifest, and test whether its text is still the one listed there.

    The manifest lists the columns ``doc_id, source, lang, n_chars, text``; ``found_text`` names the
    column that holds the text as it is found now. Returns ``doc_id, leaf, subroot, root`` of the
    manifest, ``proof_sha256``, a digest of the siblings on the way to the root, ``folded_root``,
    the root that the document as found would have, and ``verified``, whether this is the root.
    Nulls may stand in any column. Rows that repeat are proved one by one; texts of any length are
    hashed whole; an empty table gives an empty result.
    """
    found = leaf_digest([*DOCUMENT_COLUMNS[:-1], found_text])
    kept = {"doc_id": F.col("doc_id").cast("long"), "found": found}
    proofs = build_manifest(docs, DOCUMENT_COLUMNS, "source", "doc_id", kept).proofs()
    siblings = F.array_join(F.transform("proof", lambda step: step["others"]), "")
    checked = proofs.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": fold_proof(F.col("found"), F.col("proof"))})
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
