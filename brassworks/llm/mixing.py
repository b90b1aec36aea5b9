"""Mixing sources to target weights by splitting exact block quotas among output shards.

Every source is an endless stream: its documents in a random but repeatable order, read
again from the start when it ends, at most three times. The mix takes the first words of
each stream, as many as the source's target. These words form blocks. A tree of fair
splits deals the blocks to the output shards: each node hands one half of its slots to
either child, and how many of a source's blocks go left is a draw without replacement
(multivariate hypergeometric), so the quotas of all shards add up to the source's exactly.
Each shard then takes its own run of blocks from the stream and shuffles them locally. Where
documents are wanted and not counts of words, each one goes whole to the shard it starts in.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brassworks.functions.joins import small_side
from brassworks.llm.text import word_count
from brassworks.session import cut_lineage

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
BLOCK_WORDS = 512
LEVELS = 4  # 2 ** LEVELS output shards, more for a large mix
SHARD_WORDS = 8_000_000  # most words in an output shard, on average
SLICES = 1024  # parts of a source's stream that are summed apart
SEED = 20240229


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``), a table as small as the list
    of sources. Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total. No target exceeds ``most_passes`` times its source; what is cut there goes to
    the others by weight. A source is cut when the share per weight reaches its own limit per
    weight, so with limits in ascending order the cut sources come first.
    """
    listed = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    table = F.array(*[F.lit(float(w)) for w in weights])
    listed = listed.withColumn("_weight", F.get(table, F.col("_rank") % len(weights)))
    limit = F.col("source_size") * F.lit(float(most_passes))
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("_weight"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(limit / F.col("_weight"), "_rank").rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    share = left / F.sum("_weight").over(after)
    listed = listed.withColumn("_share", share).withColumn("_free", F.col("_share") * F.col("_weight") <= limit)
    level = F.min(F.when(F.col("_free"), F.struct(limit / F.col("_weight"), F.col("_share")))).over(everything)
    target = F.least(limit, F.coalesce(level["_share"] * F.col("_weight"), limit))
    return listed.select("source", "source_size", target.alias("target"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _log_factorial(n: Column) -> Column:
    """ln(n!): exactly below 16, by Stirling's series from there on (error below 1e-10)."""

    def series(x: Column) -> Column:
        stirling = x * F.ln(x) - x + F.ln(x * 6.283185307179586) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
        return F.when(x < 16, F.ln(F.factorial(x.cast("int")).cast("double"))).otherwise(stirling)

    return _with(n.cast("double"), series)


def _log_weight(total: Column, marked: Column, drawn: Column, k: Column) -> Column:
    """Logarithm of the probability that ``k`` of the ``marked`` items are drawn."""
    above = F.array(marked, total - marked, drawn, total - drawn)
    below = F.array(k, marked - k, drawn - k, total - marked - drawn + k, total)
    add = lambda sums, n: sums + _log_factorial(n)
    return F.aggregate(above, F.lit(0.0), add) - F.aggregate(below, F.lit(0.0), add)


def _hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``marked`` items are among ``drawn`` out of ``total``, by inverting the distribution.

    The sum of probabilities starts nine standard deviations below the mean (what lies
    further out has less than 1e-18 of the weight) and stops where it passes ``uniform``.
    """
    n, m, d = (c.cast("double") for c in (total, marked, drawn))
    mean = F.when(n > 0, m * d / n).otherwise(0.0)
    deviation = F.when(n > 1, F.sqrt(m * d / n * (1 - m / n) * (n - d) / (n - 1))).otherwise(0.0)

    def bounds(x: Column) -> Column:
        low = F.greatest(F.lit(0), drawn - (total - marked), F.floor(x["mean"] - 9 * x["deviation"] - 2)).cast("long")
        high = F.least(marked, drawn, F.ceil(x["mean"] + 9 * x["deviation"] + 2)).cast("long")
        return F.struct(low.alias("low"), high.alias("high"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * (marked - k + 1) * (drawn - k + 1) / (k * (total - marked - drawn + k))
        going = state["sum"] < uniform
        return F.struct(
            F.when(going, k).otherwise(state["k"]).alias("k"),
            F.when(going, p).otherwise(state["p"]).alias("p"),
            F.when(going, state["sum"] + p).otherwise(state["sum"]).alias("sum"),
        )

    def search(x: Column) -> Column:
        first = F.exp(_log_weight(total, marked, drawn, x["low"]))
        start = F.struct(x["low"].alias("k"), first.alias("p"), first.alias("sum"))
        further = F.when(x["low"] < x["high"], F.sequence(x["low"] + 1, x["high"]))
        return F.aggregate(F.coalesce(further, F.array().cast("array<bigint>")), start, step)["k"]

    return _with(_with(F.struct(mean.alias("mean"), deviation.alias("deviation")), bounds), search)


def _uniform(*parts: Column) -> Column:
    """A repeatable number from 0 (included) to 1 (excluded)."""
    return F.pmod(F.xxhash64(*parts), F.lit(2**52)) / float(2**52)


def shard_quotas(targets: DataFrame, levels: int = LEVELS, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """Deal every source's blocks to ``2 ** levels`` shards: the ``targets`` with ``cuts`` added.

    ``cuts`` holds the ends of the shards' runs in the source's stream, in words, from 0 to
    the whole target. The node table has one row per node, with one quota per source.
    """
    words = F.floor("target").cast("long")
    listed = targets.withColumns({"_words": words, "_blocks": F.ceil(words / block_words).cast("long")})
    entries = F.array_sort(F.collect_list(F.struct(F.xxhash64("source").alias("h"), "source", F.col("_blocks"))))
    node = cut_lineage(listed.agg(entries.alias("_list"))).select(
        F.transform("_list", lambda x: x["source"]).alias("_sources"),
        F.transform("_list", lambda x: x["_blocks"]).alias("_quotas"),
        F.lit(0).cast("long").alias("_node"),
    )

    def split(quotas: Column, salt: Column) -> Column:
        total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
        start = F.struct(total.alias("total"), F.ceil(total / 2).cast("long").alias("drawn"),
                         F.array().cast("array<bigint>").alias("left"))

        def deal(state: Column, quota: Column) -> Column:
            takes = _hypergeometric(state["total"], quota, state["drawn"], _uniform(salt, F.size(state["left"])))
            return F.struct((state["total"] - quota).alias("total"), (state["drawn"] - takes).alias("drawn"),
                            F.array_append(state["left"], takes).alias("left"))

        return F.aggregate(quotas, start, deal)["left"]

    for level in range(levels):
        node = node.withColumn("_left", split(F.col("_quotas"), F.xxhash64(F.lit(seed), F.lit(level), "_node")))
        right = F.zip_with("_quotas", "_left", lambda q, x: q - x)
        halves = F.array(F.struct((F.col("_node") * 2).alias("n"), F.col("_left").alias("q")),
                         F.struct((F.col("_node") * 2 + 1).alias("n"), right.alias("q")))
        node = cut_lineage(node.select("_sources", F.explode(halves).alias("_half")).select(
            "_sources", F.col("_half.q").alias("_quotas"), F.col("_half.n").alias("_node")))
    dealt = node.select("_node", F.explode(F.arrays_zip("_sources", "_quotas")).alias("_x")).groupBy(
        F.col("_x._sources").alias("_source")).agg(F.array_sort(F.collect_list(F.struct("_node", "_x._quotas"))).alias("_runs"))
    ends = F.aggregate("_runs", F.array(F.lit(0).cast("long")),
                       lambda ends, run: F.array_append(ends, F.element_at(ends, -1) + run["_quotas"]))
    joined = listed.join(dealt, F.col("source").eqNullSafe(F.col("_source")))
    cuts = F.transform(ends, lambda end: F.least(end * block_words, F.col("_words")))
    return joined.select("source", "source_size", "target", cuts.alias("cuts"))


def shard_levels(words: float, shard_words: int = SHARD_WORDS) -> int:
    """Levels of the tree whose shards hold at most ``shard_words`` of so many words."""
    return max(LEVELS, math.ceil(math.log2(max(1.0, words / shard_words))))


def _allot(docs: DataFrame, id_column: str, source_column: str, text_column: str, size: str | None, levels: int | None,
           seed: int, slices: int, whole: bool) -> tuple[DataFrame, int]:
    """What ``allot`` returns, and the number of shards."""
    words = F.col(size) if size else word_count(F.col(text_column))
    docs = docs.select(F.struct(*docs.columns).alias("_row"), F.col(id_column).alias("_id"), F.col(source_column).alias("_source"), words.alias("_size"))
    if slices & (slices - 1) or slices > 1024:
        raise ValueError("slices must be a power of two up to 1024")
    slice_of = F.shiftright("_order", 64 - slices.bit_length() + 1)
    docs = docs.withColumn("_order", F.xxhash64(F.lit(seed), "_id")).withColumn("_slice", slice_of)
    parts = cut_lineage(docs.groupBy(F.col("_source").alias("source"), "_slice").agg(F.sum("_size").alias("_words")))
    if levels is None:
        levels = shard_levels(parts.agg(F.sum("_words")).first()[0] or 0)
    targets = source_targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    quotas = shard_quotas(targets, levels=levels, seed=seed).withColumnRenamed("source", "_source")

    def run(shard: Column) -> Column:
        return F.struct(shard.alias("shard"), F.get("cuts", shard).alias("low"), F.get("cuts", shard + 1).alias("high"))

    def meets_slice(run: Column) -> Column:
        first = [F.col("_offset") + turn * F.col("source_size") for turn in range(MOST_PASSES)]
        return reduce(or_, [(run["low"] < start + F.col("_words")) & (run["high"] > start) for start in first])

    runs = F.filter(F.transform(F.sequence(F.lit(0), F.lit(2**levels - 1)), run), meets_slice)
    plan = cut_lineage(offsets.join(small_side(quotas), F.col("source").eqNullSafe(F.col("_source"))).select(
        F.struct("source", F.col("_slice")).alias("_part"), "_offset", "source_size", "target",
        F.element_at("cuts", -1).alias("_end"), runs.alias("_runs")))

    within = Window.partitionBy("_part").orderBy("_order", "_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("_part", F.struct(F.col("_source").alias("source"), F.col("_slice")))
    placed = placed.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    placed = placed.join(plan, "_part")
    begin = F.col("_before") + F.col("_offset")

    def taken(turn: Column) -> Column:
        first = begin + turn * F.col("source_size")

        def piece(run: Column) -> Column:
            low, high = F.greatest(run["low"], first), F.least(run["high"], first + F.col("_size"))
            if whole:
                starts_here = (low == first) & (high > low) & (first * 2 + F.col("_size") <= F.col("_end") * 2)
                high = F.when(starts_here, first + F.col("_size")).otherwise(low)
            return F.struct(run["shard"].alias("shard"), turn.alias("pass"), (low - first).alias("start"), (high - low).alias("words"))

        return F.filter(F.transform("_runs", piece), lambda p: p["words"] > 0)

    passes = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), taken))
    mix = F.struct(F.col("_size").alias("size"), "source_size", "target", passes.alias("pieces"))
    return placed.select("_row", mix.alias("_mix")), 2**levels


def allot(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
          size: str | None = None, levels: int | None = None, seed: int = SEED, slices: int = SLICES, whole: bool = False) -> DataFrame:
    """Decide what the mix takes of every row: the row as ``_row``, and a struct ``_mix``.

    ``_mix`` has the row's ``size`` in words, its ``source_size`` and ``target``, and ``pieces``:
    the parts taken, as ``shard, pass, start, words``. With ``whole``, a document is taken whole or
    not at all, by the side of the target's end on which its middle lies, so a source misses its
    target by half a document at most. ``size`` names a column that already holds the words of each
    row. The number of shards, ``2 ** levels``, follows from the size of the mix if it isn't given.

    A stream's order comes from a keyed hash of the id, so that reruns agree. Streams are summed in
    ``slices`` parts, and a source that holds most rows is spread over as many tasks. Rows that repeat
    count as often as they occur, texts without words have no pieces, and an empty table gives none.
    """
    return _allot(docs, id_column, source_column, text_column, size, levels, seed, slices, whole)[0]


def mix_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                  levels: int | None = None, seed: int = SEED) -> DataFrame:
    """The mixed rows, unchanged, in shuffled order within their output shard.

    Every document is whole. One that is taken more than once appears as often; texts without words are left out.
    """
    parts, shards = _allot(docs, id_column, source_column, text_column, None, levels, seed, SLICES, whole=True)
    parts = parts.select("_row", F.explode("_mix.pieces").alias("_piece"))
    parts = parts.withColumn("_turn", F.xxhash64(F.lit(seed), "_piece", F.col("_row")[id_column]))
    parts = parts.repartitionById(shards, F.col("_piece.shard")).sortWithinPartitions("_turn")
    return parts.select("_row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    words = F.aggregate("_mix.pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["words"])
    return allot(sizes, size="size").select("_row.doc_id", "_row.size", "_mix.source_size", "_mix.target", words.alias("taken"))
