"""Toxicity of texts by a small recurrent network that reads overlapping windows of words.

Each word enters as the sum of what its letters (hashed runs of three) and the word itself say.
Two gated recurrent layers read the window, one from either end, and attention weighs their
states into one value. A text is as toxic as its most toxic window, so a single insult in a
long text is found. The network is trained here, with numpy, on texts labelled as a whole:
after a first pass, only those windows of a toxic text that look toxic are learnt as such.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brassworks.llm import words as w
from brassworks.llm.labels import remainder, training_sample
from brassworks.llm.quality import calibrate

#: Words in a window, and from one window's start to the next: every run of 13 words lies whole in one.
WINDOW, STRIDE = 16, 4
STATES, INPUTS = 8, 12
LETTER_BITS, WORD_BITS = 13, 12
TOXIC = 0.7

#: Most labelled documents that the network is trained on, and most windows that it learns from
#: in one pass over a clean and over a toxic one.
TRAINING_DOCUMENTS = 4_000
TRAINING_WINDOWS = np.array([8, 8])

#: How far, in log-odds, a text may lie from the decision point and still count in part for either side.
SOFT = 2.0

#: Passes over the documents, and steps that few documents are repeated for.
PASSES, STEPS = 4, 700

Weights = dict[str, np.ndarray]


def start_weights(seed: int = 3) -> Weights:
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    return {
        "letters": draw(1 << LETTER_BITS, INPUTS) * 30, "words": draw(1 << WORD_BITS, INPUTS) * 3,
        "in": draw(INPUTS, 6 * STATES), "bias": np.zeros(6 * STATES, np.float32),
        "forward": draw(STATES, 3 * STATES), "backward": draw(STATES, 3 * STATES),
        "attention": draw(2 * STATES), "out": draw(2 * STATES), "shift": np.zeros(1, np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


class Words:
    """The distinct words of some texts as network inputs; the last one stands for no word."""

    def __init__(self, part: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        hashes = w.word_hashes(part, starts, ends)
        distinct, first, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        starts, length = starts[first], ends[first] - starts[first]
        self.offsets = np.cumsum(length) - length
        at = np.repeat(starts - self.offsets, length) + np.arange(length.sum())
        edge = np.zeros(len(at) + 1, dtype=bool)
        edge[self.offsets] = edge[-1] = True
        codes = part[at].astype(np.uint64)
        before, after = np.where(edge[:-1], 0, np.roll(codes, 1)), np.where(edge[1:], 0, np.roll(codes, -1))
        self.letters = (w.mix(codes | before << np.uint64(8) | after << np.uint64(16)) >> np.uint64(64 - LETTER_BITS)).astype(np.int32)
        self.words = (distinct >> np.uint64(64 - WORD_BITS)).astype(np.int32)
        self.length = length

    def some(self, numbers: np.ndarray) -> Words:
        """Only the words with these numbers, for a step that reads few of them."""
        few = copy(self)
        few.words, few.length = self.words[numbers], self.length[numbers]
        few.offsets = np.cumsum(few.length) - few.length
        few.letters = self.letters[np.repeat(self.offsets[numbers] - few.offsets, few.length) + np.arange(few.length.sum())]
        return few

    def inputs(self, weights: Weights) -> np.ndarray:
        table = np.zeros((len(self.words) + 1, INPUTS), dtype=np.float32)
        if len(self.words):
            letters = np.add.reduceat(weights["letters"][self.letters], self.offsets, axis=0)
            table[:-1] = letters / self.length[:, None] ** np.float32(0.5) + weights["words"][self.words]
        return table


def windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows of each text, and the text of each window; -1 is no word.

    ``rows`` has the number of each text's first word, and the end. The last window of a text
    ends with its last word. A text without words has one empty window.
    """
    counts = np.diff(rows)
    many = np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(counts)), many)
    turn = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    start = np.minimum(turn * STRIDE, np.maximum(0, counts[text] - WINDOW))
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < counts[text][:, None], at + rows[:-1][text][:, None], -1), text


def _read(gates: np.ndarray, at: np.ndarray, hidden: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one recurrent layer after each word of ``at`` (steps by windows)."""
    n = STATES
    states = np.zeros((len(at) + 1, at.shape[1], n), dtype=np.float32)
    for t in range(len(at)):
        given, past = gates[at[t]], states[t] @ hidden
        gate = _sigmoid(given[:, : 2 * n] + past[:, : 2 * n])
        new = np.tanh(given[:, 2 * n :] + gate[:, n:] * past[:, 2 * n :])
        states[t + 1] = new + gate[:, :n] * (states[t] - new)
        if keep is not None:
            keep.append((gate, new, past[:, 2 * n :]))
    return states


def forward(weights: Weights, table: np.ndarray, at: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Log-odds of each window (rows of ``at``, numbers of ``table`` rows)."""
    gates = table @ weights["in"] + weights["bias"]
    steps = np.ascontiguousarray(at.T)
    one, two = ([], []) if keep is not None else (None, None)
    ahead = _read(np.ascontiguousarray(gates[:, : 3 * STATES]), steps, weights["forward"], one)
    back = _read(np.ascontiguousarray(gates[:, 3 * STATES :]), steps[::-1], weights["backward"], two)
    states = np.concatenate([ahead[1:], back[:0:-1]], axis=2)
    heat = states @ weights["attention"]
    heat[steps == len(table) - 1] = -30
    share = np.exp(heat - heat.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    if keep is not None:
        keep.update(steps=steps, one=one, two=two, ahead=ahead, back=back, states=states, share=share, pooled=pooled)
    return pooled @ weights["out"] + weights["shift"]


def _unread(slope: np.ndarray, states: np.ndarray, kept: list, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes at the gates of each step and at the layer's weights, from those at its states."""
    n, total = STATES, np.zeros_like(hidden)
    gates = np.empty((len(kept), slope.shape[1], 3 * n), dtype=np.float32)
    carry = np.zeros_like(slope[0])
    for t in range(len(kept) - 1, -1, -1):
        gate, new, past = kept[t]
        carry = carry + slope[t]
        fresh = carry * (1 - gate[:, :n]) * (1 - new * new)
        both = np.concatenate([carry * (states[t] - new), fresh * past], axis=1) * gate * (1 - gate)
        gates[t] = np.concatenate([both, fresh], axis=1)
        inner = np.concatenate([both, fresh * gate[:, n:]], axis=1)
        total += states[t].T @ inner
        carry = carry * gate[:, :n] + inner @ hidden.T
    return gates, total


def gradients(weights: Weights, words: Words, at: np.ndarray, labels: np.ndarray) -> Weights:
    """Slopes of the mean logistic loss over the windows ``at``."""
    keep: dict = {}
    table = words.inputs(weights)
    error = (_sigmoid(forward(weights, table, at, keep)) - labels).astype(np.float32) / len(at)
    pooled = error[:, None] * weights["out"]
    share, states = keep["share"], keep["states"]
    value = np.einsum("tbh,bh->tb", states, pooled)
    heat = share * (value - (share * value).sum(axis=0))
    slope = share[:, :, None] * pooled + heat[:, :, None] * weights["attention"]
    one, forward_slope = _unread(slope[:, :, :STATES], keep["ahead"], keep["one"], weights["forward"])
    two, backward_slope = _unread(slope[::-1, :, STATES:], keep["back"], keep["two"], weights["backward"])
    gates = np.concatenate([one, two[::-1]], axis=2).reshape(-1, 6 * STATES)
    flat = keep["steps"].ravel()
    inputs = gates @ weights["in"].T
    order = np.argsort(flat, kind="stable")
    used, first = np.unique(flat[order], return_index=True)
    at_words = np.zeros_like(table)
    at_words[used] = np.add.reduceat(inputs[order], first, axis=0)
    at_words = at_words[:-1]
    letters, own = np.zeros_like(weights["letters"]), np.zeros_like(weights["words"])
    touched = np.zeros(len(at_words), dtype=bool)
    touched[used[used < len(at_words)]] = True
    spread = np.repeat(at_words / words.length[:, None] ** np.float32(0.5), words.length, axis=0)
    inside = np.repeat(touched, words.length)
    np.add.at(letters, words.letters[inside], spread[inside])
    np.add.at(own, words.words[touched], at_words[touched])
    return {
        "letters": letters, "words": own, "in": table[flat].T @ gates, "bias": gates.sum(axis=0),
        "forward": forward_slope, "backward": backward_slope, "attention": np.einsum("tb,tbh->h", heat, states),
        "out": error @ keep["pooled"], "shift": error.sum(keepdims=True),
    }


def _prepared(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    data, offsets = w.text_buffer(texts)
    part = w.LOWER[data]
    starts, ends, rows = w.word_spans(part, offsets)
    words = Words(part, starts, ends)
    at, text = windows(rows)
    return words, np.append(words.which, len(words.words))[at], text


def decision_point(odds: np.ndarray, labels: np.ndarray) -> float:
    """The log-odds that part toxic from clean texts best, by a mean of precision and recall (F0.5).

    Precision weighs more, as most texts are clean. Texts near the point count in part, as a few labelled ones would otherwise decide alone.
    """
    points = np.linspace(odds.min(), odds.max(), 400)
    above = 1 / (1 + np.exp(-np.clip((odds - points[:, None]) / SOFT, -50, 50)))
    return float(points[np.argmax(above @ labels / (above.sum(axis=1) + 0.25 * labels.sum()))])


def train(texts: pa.Array, labels: np.ndarray, batch: int = 64, seed: int = 1) -> Weights:
    """Train the network on texts labelled 1 (toxic) or 0, and scale its output to probabilities.

    A fifth of the texts is kept aside for the scale: their decision point scores ``TOXIC``.
    """
    random = np.random.default_rng(seed)
    aside = random.random(len(labels)) < 0.2
    weights = start_weights(seed)
    means = {k: np.zeros_like(v) for k, v in weights.items()}
    squares = {k: np.zeros_like(v) for k, v in weights.items()}
    rows = random.permutation(np.flatnonzero(~aside))
    parts = [(part, _prepared(texts.take(pa.array(part)))) for part in np.array_split(rows, len(rows) // 400 + 1)]
    most = TRAINING_WINDOWS[labels]
    steps = sum(int(np.minimum(np.bincount(text), most[part]).sum()) // batch + 1 for part, (_, _, text) in parts if len(part))
    passes = max(PASSES, -(-STEPS // max(1, steps)))
    step = 0
    for turn in range(passes):
        for rows, (words, at, text) in parts:
            toxic = labels[rows][text] == 1
            score = forward(weights, words.inputs(weights), at)
            best = np.full(len(rows), -np.inf, dtype=np.float32)
            np.maximum.at(best, text, score)
            mark = random.random(len(at)) * (1 if turn == 0 else np.where(score >= best[text], 0, 1))
            order = np.lexsort((mark, text))
            rank = np.empty(len(at), dtype=np.int64)
            rank[order] = np.arange(len(at)) - np.searchsorted(text, text[order])
            used = (rank < most[rows][text]) & (~toxic | (turn == 0) | (score >= np.minimum(best[text], 0)))
            used = random.permutation(np.flatnonzero(used))
            for low in range(0, len(used), batch):
                now = used[low : low + batch]
                numbers, place = np.unique(at[now], return_inverse=True)
                few = words.some(numbers[numbers < len(words.words)])
                step += 1
                rate = 0.01 * min(1.0, step / 50) * (1 - 0.8 * turn / passes)
                for k, slope in gradients(weights, few, place.reshape(len(now), WINDOW), toxic[now]).items():
                    means[k] += 0.1 * (slope - means[k])
                    squares[k] += 0.01 * (slope * slope - squares[k])
                    correction = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    weights[k] -= np.float32(rate * correction) * means[k] / (np.sqrt(squares[k]) + np.float32(1e-7))
    odds = text_odds(texts.filter(pa.array(aside)), weights)
    slope, shift = calibrate(odds, labels[aside])
    if 0 < labels[aside].sum() < aside.sum():
        shift = np.log(TOXIC / (1 - TOXIC)) - slope * decision_point(odds, labels[aside])
    weights["out"] *= np.float32(slope)
    weights["shift"] = (weights["shift"] * slope + shift).astype(np.float32)
    return weights


def text_odds(column: pa.Array, weights: Weights) -> np.ndarray:
    """Log-odds of the most toxic window of each text."""
    out = np.full(len(column), -np.inf)
    _, offsets = w.text_buffer(column)
    for low, high in w.row_blocks(offsets):
        words, at, text = _prepared(column.slice(low, high - low))
        table = words.inputs(weights)
        for first in range(0, len(at), 4096):
            odds = forward(weights, table, at[first : first + 4096])
            np.maximum.at(out, low + text[first : first + 4096], odds)
    return out


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    if table.num_rows:
        table = table.sort_by([("text", "ascending"), ("label", "ascending")]).combine_chunks()  # tasks end in any order
        weights = train(table["text"].combine_chunks(), table["label"].to_numpy())
        values = [np.asarray(v, dtype=np.float32).tobytes() for v in weights.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(weights)), pa.array(values)], ["name", "value"])


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Weights | None:
    """The network trained on at most ``most`` documents that ``labels`` (``doc_id, toxic``) marks.

    None without such documents; every text then scores 0. Rows that repeat are learned from as
    often as they occur. One task trains the network, and only its weights come to the driver.
    """
    sample = training_sample(docs, labels, "toxic", most).repartition(1)
    rows = sample.mapInArrow(_train, "name string, value binary").collect()
    shapes = {k: v.shape for k, v in start_weights().items()}
    return {r["name"]: np.frombuffer(r["value"], np.float32).reshape(shapes[r["name"]]) for r in rows} or None


def _score(batches: Iterator[pa.RecordBatch], weights: Weights | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        odds = text_odds(batch.column(2), weights) if weights else np.full(batch.num_rows, -np.inf)
        scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) if weights else np.zeros(len(odds))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], ["doc_id", "held_out", "score"])


def toxicity_scores(docs: DataFrame, weights: Weights | None) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; a null text counts as empty."""
    rows = docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "text")
    scored = rows.mapInArrow(partial(_score, weights=weights), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a network trained on the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return toxicity_scores(docs, train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
