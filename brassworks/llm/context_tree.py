"""Language-model scores by context-tree weighting over bytes.

A byte is eight yes-or-no decisions. Each decision is predicted in every context, from no
preceding byte to ``DEPTH`` of them, by the Krichevsky-Trofimov estimate of what followed
there in training. Context-tree weighting mixes the depths: a context's estimate and the
product of its longer contexts weigh as much as they would have saved in coding the corpus.
The counts come from all training texts; the mixed probabilities are then fixed, so that a
text's score doesn't depend on the order of texts.

Before a word's bytes stands one more decision: whether training knows the word. The spelling of
an unknown one isn't scored, so that a long name or a number costs no more than any other new word.

Contexts that end in the same ``SPLIT`` bytes are weighed in one task, the few shorter ones on the
driver. Each distinct run of bytes thus gets its probability once, and the texts look it up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brassworks.llm import words as w
from brassworks.llm.bytegrams import Counter, codes, most_frequent, text_stream
from brassworks.llm.labels import remainder
from brassworks.session import cut_lineage

DEPTH = 5

#: Contexts of at least so many bytes are spread over tasks by their last ones.
SPLIT = 3

#: Distinct runs of bytes that a task weighs, on average.
TASK_CODES = 300_000

#: Runs of bytes and words whose probabilities are sent to all tasks, the most frequent ones; those of the others are joined.
FREQUENT_CODES = 1_200_000
FREQUENT_WORDS = 500_000

WORD, CONTEXT, HELD_OUT = -1, 0, 1  # kinds of counts: words, and runs of bytes in training and held-out texts
SLOT_BITS = 21


class ContextTree(NamedTuple):
    """``nodes[depth][bit]`` has the known contexts and the probability of a 1 after each."""

    nodes: list[list[tuple[np.ndarray, np.ndarray]]]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 7
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3)
    return series - sum(np.log(x + k) for k in range(7))


class Layer(NamedTuple):
    """One binary decision in all contexts of some successive depths."""

    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # by depth: contexts, decisions, and how many were a 1
    parents: list[np.ndarray]  # by depth but the first: places of the contexts that are one byte shorter
    stop: list[np.ndarray]  # by depth: the weight of a context against its longer ones
    weighted: np.ndarray  # logarithm of what the first depth's contexts and all longer ones give together


def _low_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys & np.uint64((1 << bits) - 1)


def code_levels(keys: np.ndarray, counts: np.ndarray, depths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each number of context bytes, sorted codes of these and the next byte, and how often they occur."""
    levels = []
    for depth in depths:
        shorter, which = np.unique(_low_bits(keys, 8 * (depth + 1)), return_inverse=True)
        levels.append((shorter, np.bincount(which, counts, len(shorter))))
    return levels


def weigh(levels: list[tuple[np.ndarray, np.ndarray]], bit: int, first: int = 0,
          longer: tuple[np.ndarray, np.ndarray] | None = None) -> Layer:
    """Weigh the depths from ``first`` on for one bit of the next byte.

    ``longer`` has contexts of the last depth and the sums of what their longer ones give, if there are any.
    """
    found = []
    for keys, counts in levels:
        prefix = keys >> np.uint64(8 - bit)
        start = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1])) if len(keys) else np.zeros(0, np.int64)
        ones = counts * ((keys >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.float64)
        total, yes = (np.add.reduceat(x, start) if len(keys) else np.zeros(0) for x in (counts.astype(float), ones))
        found.append((prefix[start], total, yes))
    parents = [np.searchsorted(found[i][0], _low_bits(found[i + 1][0], 8 * (first + i) + bit)) for i in range(len(found) - 1)]
    below = None
    if longer is not None:
        below = np.zeros(len(found[-1][0]))
        below[np.searchsorted(found[-1][0], longer[0])] = longer[1]
    stop: list[np.ndarray] = []
    weighted = np.zeros(0)
    for i in range(len(found) - 1, -1, -1):
        keys, total, yes = found[i]
        estimate = _log_gamma(yes + 0.5) + _log_gamma(total - yes + 0.5) - np.log(np.pi) - _log_gamma(total + 1)
        weighted = estimate if below is None else np.logaddexp(estimate, below) - np.log(2)
        stop.insert(0, np.ones(len(keys)) if below is None else np.exp(estimate - np.log(2) - weighted))
        if i:
            below = np.bincount(parents[i - 1], weighted, len(found[i - 1][0])).astype(float)  # whole numbers if empty
    return Layer(found, parents, stop, weighted)


def mix(layer: Layer, so_far: np.ndarray, left: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """By depth, the contexts and the mixed probability of a 1 after each.

    ``so_far`` is what shorter contexts give to each one of the first depth, and ``left`` the
    weight that they leave; the same is returned for contexts longer than the last depth's.
    """
    nodes = []
    for i, (keys, total, yes) in enumerate(layer.found):
        if i:
            so_far, left = so_far[layer.parents[i - 1]], left[layer.parents[i - 1]]
        here = (yes + 0.5) / (total + 1)
        nodes.append((keys, (so_far + left * here).astype(np.float32)))
        so_far, left = so_far + left * layer.stop[i] * here, left * (1 - layer.stop[i])
    return nodes, so_far, left


def build_tree(levels: list[tuple[np.ndarray, np.ndarray]]) -> ContextTree:
    """Weigh all depths. ``levels[d]`` has sorted codes of ``d`` context bytes and the next, and counts."""
    layers = [weigh(levels, bit) for bit in range(8)]
    mixed = [mix(layer, np.zeros(len(layer.weighted)), np.ones(len(layer.weighted)))[0] for layer in layers]
    return ContextTree([list(depth) for depth in zip(*mixed)])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), dtype=bool)


def log_probability(tree: ContextTree, wanted: np.ndarray) -> np.ndarray:
    """log10 of the probability of each code's last byte after those before it.

    A decision is predicted by the longest context known for it, and is even if none is.
    """
    total = np.zeros(len(wanted))
    for bit in range(8):
        one = np.full(len(wanted), 0.5)
        open_ = np.arange(len(wanted))
        for depth in range(len(tree.nodes) - 1, -1, -1):
            keys, chance = tree.nodes[depth][bit]
            at, known = _find(keys, _low_bits(wanted[open_], 8 * (depth + 1)) >> np.uint64(8 - bit))
            one[open_[known]] = chance[at[known]]
            open_ = open_[~known]
        is_one = (wanted >> np.uint64(7 - bit)) & np.uint64(1) == 1
        total += np.log10(np.where(is_one, one, 1 - one))
    return total


def _part_codes(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All codes of a task, their counts in training texts and those in all texts."""
    columns = list(zip(*[[c.to_numpy() for c in batch.columns] for batch in batches])) or [[np.zeros(0, np.int64)]] * 3
    keys, trained, n = (np.concatenate(c) for c in columns)
    return keys.astype(np.uint64), trained, n


def _longer_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What contexts of ``SPLIT`` bytes and more give, summed up by the shorter ones that they extend."""
    keys, trained, _ = _part_codes(batches)
    levels = code_levels(keys[trained > 0], trained[trained > 0], range(SPLIT, DEPTH + 1))
    for bit in range(8):
        layer = weigh(levels, bit, SPLIT)
        shorter, which = np.unique(_low_bits(layer.found[0][0], 8 * (SPLIT - 1) + bit), return_inverse=True)
        sums = np.bincount(which, layer.weighted, len(shorter)).astype(float)
        columns = [pa.array(np.full(len(shorter), bit, np.int32)), pa.array(shorter.view(np.int64)), pa.array(sums)]
        yield pa.RecordBatch.from_arrays(columns, ["bit", "key", "weighted"])


def _code_values(batches: Iterator[pa.RecordBatch], short: ContextTree, starts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    keys, trained, n = _part_codes(batches)
    levels = code_levels(keys[trained > 0], trained[trained > 0], range(SPLIT, DEPTH + 1))
    mixed = []
    for bit, (shorter, so_far, left) in enumerate(starts):
        layer = weigh(levels, bit, SPLIT)
        at = np.searchsorted(shorter, _low_bits(layer.found[0][0], 8 * (SPLIT - 1) + bit))
        mixed.append(mix(layer, so_far[at], left[at])[0])
    values = log_probability(ContextTree([*short.nodes, *[list(depth) for depth in zip(*mixed)]]), keys)
    for low in range(0, len(keys), 200_000):
        part = slice(low, low + 200_000)
        columns = [pa.array(keys[part].view(np.int64)), pa.array(n[part]), pa.array(values[part].astype(np.float32))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "n", "value"])


def code_values(counts: DataFrame) -> DataFrame:
    """``key, n, value``: the log10 probability of each code's last byte after those before it.

    ``counts`` has every code once, with its count in training texts and in all (``key, trained, n``).
    """
    parts = counts.count() // TASK_CODES + 1
    ending = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SPLIT) - 1))
    spread = cut_lineage(counts.select("key", "trained", "n").repartition(parts, ending))
    longer = spread.mapInArrow(_longer_weights, "bit int, key long, weighted double")
    longer = longer.groupBy("bit", "key").agg(F.sum("weighted").alias("weighted")).toArrow()
    bits, keys, sums = (longer[c].to_numpy() for c in ("bit", "key", "weighted"))
    short = spread.filter("trained > 0").groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * SPLIT) - 1)).alias("key"))
    short = short.agg(F.sum("trained").alias("n")).toArrow()
    levels = code_levels(short["key"].to_numpy().astype(np.uint64), short["n"].to_numpy(), range(SPLIT))
    mixed, starts = [], []
    for bit in range(8):
        layer = weigh(levels, bit, 0, (keys[bits == bit].astype(np.uint64), sums[bits == bit]))
        nodes, so_far, left = mix(layer, np.zeros(len(layer.weighted)), np.ones(len(layer.weighted)))
        mixed.append(nodes)
        starts.append((nodes[-1][0], so_far, left))
    tree = ContextTree([list(depth) for depth in zip(*mixed)])
    return cut_lineage(spread.mapInArrow(partial(_code_values, short=tree, starts=starts), "key long, n long, value float"))


class Lookup:
    """Values of sorted codes, the most of them found at once in a table of slots."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._known, self._values = keys, values
        slot = self._slot(keys)
        self._keys = np.full(1 << SLOT_BITS, 2**64 - 1, dtype=np.uint64)
        self._quick = np.zeros(1 << SLOT_BITS, dtype=np.float32)
        self._keys[slot], self._quick[slot] = keys, values

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)

    def __call__(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values, 0 for codes that aren't known, and the places of these."""
        slot = self._slot(wanted)
        out = self._quick[slot]
        missed = np.flatnonzero(self._keys[slot] != wanted)
        if not len(missed):
            return out, missed
        distinct, which = np.unique(wanted[missed], return_inverse=True)
        at, known = _find(self._known, distinct)
        values = np.where(known, self._values[at], 0) if len(self._values) else np.zeros(len(distinct), np.float32)
        out[missed] = values[which]
        return out, missed[~known[which]]


def _blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    data, offsets = w.text_buffer(column)
    for low, high in w.row_blocks(offsets):
        part = w.LOWER[data[offsets[low] : offsets[high]]]
        starts, ends, rows = w.word_spans(part, offsets[low : high + 1] - offsets[low])
        stream, at = text_stream(part, starts, ends, rows, DEPTH)
        yield low, high, w.word_hashes(part, starts, ends), rows, codes(stream, DEPTH + 1), at


def _real(at: np.ndarray) -> np.ndarray:
    """Which bytes of a stream belong to texts, and not to the signs before them."""
    real = np.ones(at[-1], dtype=bool)
    real[(at[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return real


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = Counter()
    for batch in batches:
        trained = batch.column(1)
        for kind, texts in ((CONTEXT, batch.column(0).filter(trained)), (HELD_OUT, batch.column(0).filter(pc.invert(trained)))):
            for _, _, hashes, _, grams, at in _blocks(texts):
                counter.add(kind, grams[_real(at)])
                if kind == CONTEXT:
                    counter.add(WORD, hashes)
                yield from counter.batches()
    yield from counter.batches(last=True)


def _word_places(grams: np.ndarray, rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins in a stream, and where the next one could: after the space behind it."""
    to = np.flatnonzero(_low_bits(grams, 8) == 32) + 1
    begin = np.concatenate([[0], to])[:-1]
    filled = np.diff(rows) > 0
    begin[rows[:-1][filled]] = at[:-1][filled] + DEPTH
    return begin, to


def _score(batches: Iterator[pa.RecordBatch], codes: np.ndarray, values: np.ndarray, frequent: np.ndarray,
           logs: np.ndarray, end_log: float) -> Iterator[pa.RecordBatch]:
    """Sums over what the tables sent here have, and what is left to be joined.

    A held-out text's word that isn't frequent may be unknown. What its bytes give is kept with the
    word in ``rare``, and counts only if the word is found in training.
    """
    lookup = Lookup(codes, values)
    names = ["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rare", "rare_codes"]
    for batch in batches:
        for low, high, hashes, rows, grams, at in _blocks(batch.column(2)):
            chance, lost = lookup(grams)
            real = _real(at)
            chance[~real] = 0
            lost = lost[real[lost]]
            distinct, which = np.unique(hashes, return_inverse=True)
            place, hit = _find(frequent, distinct)
            missed = np.flatnonzero(~hit[which])
            held_out = np.repeat(batch.column(1).slice(low, high - low).to_numpy(zero_copy_only=False), np.diff(rows))
            begin, to = _word_places(grams, rows, at)
            unsure = missed[held_out[missed]]
            edges = np.zeros(len(grams) + 1, dtype=np.int8)
            edges[begin[unsure]] += 1
            edges[to[unsure]] -= 1
            apart = np.cumsum(edges[:-1], dtype=np.int8) > 0
            letters = np.concatenate([[0.0], np.cumsum(np.where(apart, chance, 0), dtype=np.float64)])
            apart_codes, lost = lost[apart[lost]], lost[~apart[lost]]
            chance[apart] = 0
            rare_codes = pa.ListArray.from_arrays(pa.array(np.searchsorted(lost, at).astype(np.int32)), pa.array(grams[lost].view(np.int64)))
            score = np.add.reduceat(chance, at[:-1], dtype=np.float64)
            value = np.where(hit, logs[place], 0.0) if len(frequent) else np.zeros(len(distinct))
            sums = np.concatenate([[0.0], np.cumsum(value[which])])
            hits = np.concatenate([[0], np.cumsum(hit[which])])
            misses = np.arange(len(hits)) - hits
            tokens = np.diff(rows) + 1
            of_word = np.append(np.searchsorted(apart_codes, begin[missed]), len(apart_codes)).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(misses[rows].astype(np.int32)), pa.StructArray.from_arrays(
                [pa.array(hashes[missed].view(np.int64)), pa.array(letters[to[missed]] - letters[begin[missed]]),
                 pa.ListArray.from_arrays(pa.array(of_word), pa.array(grams[apart_codes].view(np.int64)))], ["key", "letters", "codes"]))
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(i).slice(low, high - low) for i in (0, 1)],
                    pa.array(tokens), pa.array(np.diff(hits[rows]) + int(end_log > 0)),
                    pa.array(np.diff(sums[rows]) + end_log), pa.array(score), rare, rare_codes,
                ],
                names,
            )


def score_texts(docs: DataFrame, parts: int = 7, held_out: int = 2) -> DataFrame:
    """Scores of every document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    A text is its words, with A to Z in lower case, and one end; null is the empty text. The
    model learns from the documents whose id isn't in the held-out part. ``score`` is its log10
    probability of the text; ``base_score`` that of a unigram model with one count added per
    word. To both, all words that don't occur in training are one and the same. How likely such a
    word is follows from the share of training tokens that are words seen only once.
    Without training documents every decision is even.
    """
    part = remainder("doc_id", parts)
    learnt = (part != held_out).alias("trained")
    counted = docs.select("text", learnt).mapInArrow(_count, "kind int, key long, n long")
    counts = cut_lineage(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")))
    trained = docs.filter(part != held_out).select("doc_id").count()
    words = counts.filter(F.col("kind") == WORD).select("key", "n")
    total, distinct, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    train_tokens, vocabulary = total + trained, distinct + (trained > 0)
    new_word = (once + 0.5) / (train_tokens + 1)

    trained_n = F.sum(F.when(F.col("kind") == CONTEXT, F.col("n")).otherwise(0)).alias("trained")
    values = code_values(counts.filter(F.col("kind") != WORD).groupBy("key").agg(trained_n, F.sum("n").alias("n")))
    common, least_code = most_frequent(values.withColumn("entries", F.lit(1)), FREQUENT_CODES)
    common = common.select("key", "value").toArrow().sort_by("key")

    frequent, least = most_frequent(words.withColumn("entries", F.lit(1)), FREQUENT_WORDS)
    table = frequent.select("key", "n").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    score = partial(_score, codes=common["key"].to_numpy().astype(np.uint64), values=common["value"].to_numpy(),
                    frequent=keys[order], logs=np.log10(table["n"].to_numpy()[order] + 1.0), end_log=float(np.log10(trained + 1)))
    scored = docs.select("doc_id", (part == held_out).alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, "
               "rare array<struct<key: long, letters: double, codes: array<long>>>, rare_codes array<long>")
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).select("row", "word.*").join(words.filter(F.col("n") < least), "key")
    codes_left = scored.select("row", F.explode("rare_codes").alias("key")).unionAll(rare.select("row", F.explode("codes").alias("key")))
    codes_left = codes_left.join(values.filter(F.col("n") < least_code).select("key", "value"), "key")
    codes_left = codes_left.groupBy("row").agg(F.sum("value").alias("more_score"))
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"),
                                   F.sum("letters").alias("letters"))
    scale = F.log10(F.lit(float(train_tokens + vocabulary + 1)))
    none = F.lit(0.0)
    known = F.col("n_known") + F.coalesce("more", F.lit(0))
    news = known * float(np.log10(1 - new_word)) + (F.col("n_tokens") - known) * float(np.log10(new_word))
    return scored.join(rare, "row", "left").join(codes_left, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", none) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("letters", none) + F.coalesce("more_score", none) + news).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
