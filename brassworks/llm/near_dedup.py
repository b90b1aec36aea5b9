"""Near-duplicate documents by one-permutation minimum hashing of word shingles.

One hash of every shingle fills all bins of a document's signature: a bin holds the smallest
hash that falls into it, and an empty bin borrows from a bin picked by a hash that is the same
for all documents. Bands of the signature put documents into buckets. In a bucket only the
pairs with one hub are candidates, so a bucket of n documents gives n - 1 pairs and not n * n.
Every candidate is confirmed on the full shingle sets. Stars alone could miss a link between two
documents that are unlike their hub. So the documents left outside a bucket's largest component
are then compared with the whole bucket: pair by pair if they are few, else in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brassworks.llm import words as w
from brassworks.llm.components import component_ids, smallest_connected
from brassworks.llm.text import rows_with_ids, rows_without_ids
from brassworks.session import cut_lineage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85  # unless asked for otherwise
BANDS, BAND_ROWS = 25, 5
BINS = BANDS * BAND_ROWS

#: Documents outside a bucket's largest component that are still compared pair by pair.
FEW_OUTSIDE = 8
TILE_ROWS = 512
TILE_SHINGLES = 4096

_PLACE = w.mix(np.arange(11, 11 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_IN_BAND = w.mix(np.arange(101, 101 + BAND_ROWS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, for runs of rows: first row, last, hashes, offsets.

    A text of fewer words than a shingle has one shingle, its whole sequence.
    """
    data, offsets = w.text_buffer(column)
    for low, high in w.row_blocks(offsets, 2 * w.BLOCK_BYTES):
        part = w.LOWER[data[offsets[low] : offsets[high]]]
        starts, ends, rows = w.word_spans(part, offsets[low : high + 1] - offsets[low])
        hashes = w.word_hashes(part, starts, ends)
        runs = max(0, len(hashes) - SHINGLE_WORDS + 1)
        shingles = np.zeros(runs, dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            shingles += hashes[k : k + runs] * _PLACE[k]
        shingles = w.mix(shingles)
        sets = []
        for a, b in zip(rows[:-1], rows[1:]):
            if b - a >= SHINGLE_WORDS:
                sets.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
            elif b > a:
                short = np.sum(hashes[a:b] * _PLACE[: b - a], dtype=np.uint64) + np.uint64(b - a)
                sets.append(w.mix(np.array([short], dtype=np.uint64)))
            else:
                sets.append(shingles[:0])
        yield low, high, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of each set; sets without members give zeros."""
    counts = np.diff(ends)
    table = np.zeros((len(counts), BINS), dtype=np.uint64)
    cell = np.repeat(np.arange(len(counts)) * BINS, counts) + (
        ((values >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    ).astype(np.int64)
    first = np.ones(len(cell), dtype=bool)
    first[1:] = cell[1:] != cell[:-1]
    filled = np.zeros(table.shape, dtype=bool)
    filled.ravel()[cell[first]] = True
    table.ravel()[cell[first]] = values[first]
    row, column = np.nonzero(~filled & (counts > 0)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        lender = w.mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * 1_000_003)) % np.uint64(BINS)
        source = lender.astype(np.int64)[column]
        found = filled[row, source]
        table[row[found], column[found]] = table[row[found], source[found]]
        row, column = row[~found], column[~found]
    return table


def _band_keys(table: np.ndarray) -> np.ndarray:
    grouped = table.reshape(len(table), BANDS, BAND_ROWS)
    return w.mix((grouped * _IN_BAND).sum(axis=2, dtype=np.uint64) + w.mix(np.arange(BANDS, dtype=np.uint64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, values, ends in shingle_sets(batch.column(1)):
            at = np.minimum(ends[:-1], max(0, len(values) - 1))
            full = np.diff(ends) > 0
            sums = [np.where(full, np.add.reduceat(x, at), 0) if len(values) else np.zeros(high - low, np.uint64)
                    for x in (values, w.mix(values + np.uint64(7)))]
            keys = _band_keys(signatures(values, ends))[full]
            lists = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, high - low),
                    pa.array(np.diff(ends)),
                    *[pa.array(x.astype(np.uint64).view(np.int64)) for x in sums],
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.ravel().view(np.int64))),
                ],
                ["id", "n", "x", "y", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, values, ends in shingle_sets(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), w.binary_column(values, ends)], ["id", "shingles"]
            )


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2), batch.column(3)):
            a = np.frombuffer(left.as_buffer(), dtype=np.uint64)
            b = np.frombuffer(right.as_buffer(), dtype=np.uint64)
            both = np.concatenate([a, b])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return cut_lineage(joined.mapInArrow(partial(_confirm, percent=percent), "a long, b long"))


def _fits(n: Column, m: Column, percent: int) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _star_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """The first document of each bucket with every other one that isn't too long or short for it."""
    hubs = entries.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("hub"))
    pairs = entries.join(hubs, "bucket").filter((F.col("id") > F.col("hub.id")) & _fits(F.col("n"), F.col("hub.n"), percent))
    return pairs.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()


def similar_in_tile(table: pa.Table, percent: int) -> pa.Table:
    """Links (``a, b``) between the outsiders of a tile and its other rows; few that connect them all.

    Counts shared shingles by multiplying the tables that say which document has which.
    """
    outside = table["outside"].to_numpy(zero_copy_only=False)
    ids, n = table["id"].to_numpy(), table["n"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["shingles"]]
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    useful = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[useful], number[column[useful]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((int(outside.sum()), int((~outside).sum())), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, TILE_SHINGLES):
        part = slice(*np.searchsorted(column, [low, low + TILE_SHINGLES]))
        has = np.zeros((len(sets), TILE_SHINGLES), dtype=np.float32)
        has[row[part], column[part] - low] = 1
        shared += has[outside] @ has[~outside].T
    i, j = np.nonzero(100 * shared >= percent * (n[outside][:, None] + n[~outside][None, :] - shared))
    names, at = np.unique(np.concatenate([ids[outside][i], ids[~outside][j]]), return_inverse=True)
    root = smallest_connected(len(names), at[: len(i)], at[len(i) :])
    return pa.table({"a": names, "b": names[root]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _near_links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the documents of ``entries`` (``bucket, id, n``) that connect all similar ones."""
    stars = _links(_star_pairs(entries, percent), sets, percent)
    parts = component_ids(stars).select(F.col("node").alias("id"), "component")
    entries = entries.join(parts, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    counts = entries.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("c")).groupBy("bucket")
    counts = counts.agg(F.max(F.struct("c", "part")).alias("largest"), F.sum("c").alias("size"))
    counts = counts.select("bucket", "size", F.col("largest.part").alias("largest"), (F.col("size") - F.col("largest.c")).alias("out"))
    entries = cut_lineage(entries.join(counts.filter("out > 0"), "bucket"))

    few, many = entries.filter(F.col("out") <= FEW_OUTSIDE), entries.filter(F.col("out") > FEW_OUTSIDE)
    other = few.filter("part <> largest").select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "part")])
    pairs = few.join(other, "bucket").filter((F.col("part") != F.col("other_part")) & _fits(F.col("n"), F.col("other_n"), percent))
    pairs = pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()

    tiles = lambda rows: F.ceil(F.col(rows) / TILE_ROWS).cast("int")
    own = lambda rows: F.pmod(F.xxhash64("id"), tiles(rows)).cast("int")
    every = lambda rows: F.explode(F.sequence(F.lit(0), tiles(rows) - 1))
    first = many.filter("part <> largest").select("bucket", "id", "n", own("out").alias("x"), every("size").alias("y"), F.lit(True).alias("outside"))
    second = many.select("bucket", "id", "n", every("out").alias("x"), own("size").alias("y"), F.lit(False).alias("outside"))
    tiled = first.union(second).join(sets, "id").groupBy("bucket", "x", "y")
    found = tiled.applyInArrow(lambda table: similar_in_tile(table, percent), "a long, b long")
    return parts.toDF("a", "b").union(_links(pairs, sets, percent)).union(cut_lineage(found))


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of similar documents, one row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of distinct five-word shingles (A to Z in lower
    case) share at least ``percent`` of their union; ``component_id`` is the smallest id reachable
    over links and ``kept`` says that the document has this id. Documents with equal sets are
    one node of the search. Texts without words are linked with nothing. A row without an id
    belongs to the group of its text but never stands for it, unless no row of it has an id.
    """
    plain = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = cut_lineage(plain.mapInArrow(_sign, "id long, n long, x long, y long, bands array<long>"))
    filled = signed.filter("n > 0")
    groups = filled.groupBy("n", "x", "y").agg(F.min("id").alias("leader"))
    leaders = filled.join(groups.select(F.col("leader").alias("id")).distinct(), "id", "left_semi")
    entries = leaders.select(F.explode("bands").alias("bucket"), "id", "n").distinct()
    shared = entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    entries = cut_lineage(entries.join(shared, "bucket", "left_semi"))
    candidates = cut_lineage(entries.select("id").distinct())
    sets = cut_lineage(rows_with_ids(plain, candidates, "id").mapInArrow(_sets, "id long, shingles binary"))
    links = _near_links(entries, sets, percent)
    components = component_ids(links).select(F.col("node").alias("leader"), "component")
    groups = groups.join(components, "leader", "left").withColumn("component", F.coalesce("component", "leader"))
    rows = signed.select("id", "n", "x", "y").join(groups, ["n", "x", "y"], "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return rows.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of similar ones, columns unchanged.

    The document with the smallest id stays, and with it every row that has this id. Rows
    without an id all stay, as nothing tells them apart.
    """
    dropped = cut_lineage(near_groups(docs, id_column, text_column, percent).filter("not kept"))
    return rows_without_ids(docs, dropped.select(F.col("doc_id").alias(id_column)), id_column)


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents, one row per document."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet"))
