"""Near-duplicate embeddings by comparing tiles in the order of their principal components.

Vectors are turned into the basis of their principal components, which leaves cosines as they
are and puts most of the length into the leading dimensions. Two tiles of vectors are compared
on these first. What the other dimensions can still add is at most the product of the lengths
that the two vectors have there, so nearly all pairs are given up early, and none wrongly.
Tiles are cut along the first component: vectors whose values there lie further apart than a
link allows never meet. Equal vectors are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brassworks.functions.joins import small_side
from brassworks.llm.components import component_ids, smallest_connected
from brassworks.session import cut_lineage

SIMILAR = 0.93
TILE_ROWS = 1024
STEP = 16  # dimensions added at a time
ROUNDING = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # else tiny and huge values leave the range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = batch.column(0).to_numpy()
        for size in np.unique(sizes):
            x = _unit(_matrix(batch.column(1).filter(pa.array(sizes == size))))
            sums[size] = sums.get(size, 0) + x.T @ x
    for size, total in sums.items():
        n = total.size
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, size, np.int32)), pa.array(np.arange(n)), pa.array(total.ravel())], ["size", "cell", "sum"]
        )


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors the orthogonal basis, axes with most of the squared length first.

    ``vectors`` has ``size, vector``. Every partition sends one matrix of sums.
    """
    sums = vectors.select("size", "vector").mapInArrow(_moments, "size int, cell long, sum double")
    rows = sums.groupBy("size", "cell").agg(F.sum("sum").alias("sum")).toArrow()
    sizes, cells, values = (rows[name].to_numpy() for name in ("size", "cell", "sum"))
    axes = {}
    for size in np.unique(sizes).tolist():
        matrix = np.zeros((size, size))
        matrix.ravel()[cells[sizes == size]] = values[sizes == size]
        axes[size] = np.ascontiguousarray(np.linalg.eigh(matrix)[1][:, ::-1])
    return axes


def _first_component(batches: Iterator[pa.RecordBatch], axes: dict[int, np.ndarray], width: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        slab = np.zeros(len(sizes), dtype=np.int32)
        for size in np.unique(sizes):
            x = _unit(_matrix(batch.column(3).filter(pa.array(sizes == size))))
            slab[sizes == size] = np.floor(x @ axes[size][:, 0] / width)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slab)], [*batch.schema.names, "slab"])


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs from ``a`` and ``b`` with a cosine of at least ``least``."""
    x, y = _unit(a), _unit(b)
    p, q = x @ axes, y @ axes
    rest = lambda v, k: np.sqrt(np.maximum(0, np.sum(v[:, k:] ** 2, axis=1)))
    k = min(STEP, p.shape[1])
    products = p[:, :k] @ q[:, :k].T
    i, j = np.nonzero(products + np.outer(rest(p, k), rest(q, k)) >= least - ROUNDING)
    sums = products[i, j]
    while k < p.shape[1] and len(i):
        sums = sums + np.concatenate([
            np.einsum("ij,ij->i", p[i[c : c + 65536], k : k + STEP], q[j[c : c + 65536], k : k + STEP])
            for c in range(0, len(i), 65536)
        ])
        k += STEP
        open_ = sums + rest(p, k)[i] * rest(q, k)[j] >= least - ROUNDING
        i, j, sums = i[open_], j[open_], sums[open_]
    close = np.flatnonzero(np.abs(sums - least) <= ROUNDING)
    keep = sums >= least
    for n in close:  # decided on the vectors as given
        u, v = a[i[n]], b[j[n]]
        keep[n] = u @ v / np.sqrt((u @ u) * (v @ v)) >= least
    return i[keep], j[keep]


def _compare(table: pa.Table, axes: dict[int, np.ndarray], least: float) -> pa.Table:
    table = table.sort_by("leader")
    ids, copies = table["leader"].to_numpy(), table["copies"].to_numpy()
    vectors, second = _matrix(table["vector"]), table["second"].to_numpy(zero_copy_only=False)
    one, two = np.flatnonzero(~second), np.flatnonzero(second)
    if len(two):
        i, j = similar_pairs(vectors[one], vectors[two], axes[vectors.shape[1]], least)
        i, j = one[i], two[j]
    else:
        i, j = similar_pairs(vectors, vectors, axes[vectors.shape[1]], least)
        i, j = i[i < j], j[i < j]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = smallest_connected(len(ids), i, j)
    found = np.flatnonzero(links)
    return pa.table({"leader": ids[found], "links": links[found].astype(np.int64), "root": ids[root[found]]})


def _usable(vector: Column) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & good & F.exists(vector, lambda x: x != 0)


def near_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", least: float = SIMILAR) -> DataFrame:
    """Links between vectors of the same label: ``vec_id, n_links, component_id, kept``, one row per vector.

    Two vectors are linked when their cosine, in double precision, is at least ``least``.
    ``n_links`` counts the other vectors linked to a row, equal ones included, and
    ``component_id`` is the smallest id reachable over links. Vectors with a null label, that
    are null or all zero, or that hold a null, infinite or NaN value have no links, nor have
    vectors of different lengths. Rows that repeat an id and its vector count as one vector.
    A row without an id gets the links and group of its vector, but adds none.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                        F.col(vector_column).alias("vector"))
    usable = F.coalesce(F.col("label").isNotNull() & _usable(F.col("vector")), F.lit(False))
    known = rows.filter(usable & F.col("id").isNotNull()).groupBy("label", "vector", "id").agg(F.lit(1).alias("one"))
    groups = cut_lineage(known.groupBy("label", "vector").agg(F.min("id").alias("leader"), F.count("one").alias("copies"))
                         .select("label", F.size("vector").alias("size"), "leader", "vector", "copies"))
    axes = principal_axes(groups)
    width = float(np.sqrt(2 - 2 * least)) + ROUNDING
    with_slab = groups.mapInArrow(partial(_first_component, axes=axes, width=width), f"{_ddl(groups)}, slab int")
    with_slab = cut_lineage(with_slab)
    counts = with_slab.groupBy("label", "size", "slab").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"))
    near = counts.alias("a").join(counts.alias("b"), ["label", "size"]).filter("abs(a.slab - b.slab) <= 1")
    near = near.groupBy("label", "size", F.col("a.slab").alias("slab")).agg(
        F.max("a.tiles").alias("tiles"), F.collect_list(F.struct("b.slab", "b.tiles")).alias("others"))

    own = F.struct("slab", F.pmod(F.xxhash64("leader"), F.col("tiles")).cast("int").alias("tile"))
    others = F.flatten(F.transform("others", lambda o: F.transform(
        F.sequence(F.lit(0), o["tiles"] - 1), lambda t: F.struct(o["slab"].alias("slab"), t.alias("tile")))))
    placed = with_slab.join(small_side(near), ["label", "size", "slab"]).withColumn("own", own)
    placed = placed.select("label", "size", "leader", "copies", "vector", "own", F.explode(others).alias("other"))
    met = placed.select("label", "size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                        "leader", "copies", "vector", (F.col("own") > F.col("other")).alias("second"))

    def compare(tiles: pa.Table) -> pa.Table:
        return _compare(tiles, axes, least)

    met = met.groupBy("label", "size", "low", "high")
    found = cut_lineage(met.applyInArrow(compare, "leader long, links long, root long"))

    links = found.groupBy("leader").agg(F.sum("links").alias("links"))
    components = component_ids(found.select(F.col("leader").alias("a"), F.col("root").alias("b")))
    groups = groups.select("label", "vector", "leader", "copies").join(links, "leader", "left")
    groups = groups.join(components.withColumnRenamed("node", "leader"), "leader", "left")
    joined = rows.withColumn("label", F.when(usable, F.col("label"))).join(groups, ["label", "vector"], "left")
    component = F.coalesce("component", "leader", "id")
    return joined.select(
        F.col("id").alias("vec_id"),
        F.coalesce(F.col("copies") - F.col("id").isNotNull().cast("int") + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _ddl(table: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in table.dtypes)



def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings, one row per vector."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
