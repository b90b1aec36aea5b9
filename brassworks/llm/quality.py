"""Quality of texts by support vectors over n-gram indicators scaled by naive Bayes.

A text is the set of its n-grams: three bytes in a row, and up to three word forms in a row.
A word's form says how it is capitalised, what sign ends it and whether it repeats the word
before. Every n-gram present counts with the logarithm of how much likelier it is in good
texts than in poor ones; a linear model with hinge loss is then fitted to these values by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brassworks.llm import words as w
from brassworks.llm.labels import remainder, training_sample

FEATURE_BITS = 18

#: Most labelled documents that the model is fitted to.
TRAINING_DOCUMENTS = 8_000


class QualityModel(NamedTuple):
    """Weight of each hashed n-gram, and the margin of a text without any."""

    weights: np.ndarray
    intercept: float


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct hashed n-grams of each text, for runs of rows: first row, last, n-grams, offsets."""
    data, offsets = w.text_buffer(column)
    for low, high in w.row_blocks(offsets):
        part, ends_of_rows = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        row = np.repeat(np.arange(high - low, dtype=np.uint64), np.diff(ends_of_rows))
        found = []

        def add(kind: int, codes: np.ndarray, rows: np.ndarray, length: int) -> None:
            same = rows[: len(codes)] == rows[length - 1 : length - 1 + len(codes)]
            hashed = w.mix(codes + np.uint64(kind << 56)) >> np.uint64(64 - FEATURE_BITS)
            found.append(((rows[: len(codes)] << np.uint64(FEATURE_BITS)) | hashed)[same])

        if len(part) >= 3:
            wide = part.astype(np.uint64)
            add(1, wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16), row, 3)
        starts, ends, _ = w.word_spans(part, ends_of_rows)
        if len(starts):
            hashes = w.word_hashes(part, starts, ends)
            capital = (part >= 65) & (part <= 90)
            last = part[ends - 1].astype(np.uint64)
            last[(last >= 97) & (last <= 122) | (last >= 128)] = 0
            form = capital[starts].astype(np.uint64) + np.uint64(2) * capital[np.minimum(starts + 1, ends - 1)]
            form += np.uint64(4) * np.concatenate([[False], hashes[1:] == hashes[:-1]]) + (last << np.uint64(3))
            word_row = row[starts]
            for n in range(1, min(3, len(form)) + 1):
                size = len(form) - n + 1
                add(1 + n, sum(form[k : k + size] << np.uint64(12 * k) for k in range(n)), word_row, n)
        keys = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint64)
        at = np.searchsorted(keys, np.arange(high - low + 1, dtype=np.uint64) << np.uint64(FEATURE_BITS))
        yield low, high, (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), at


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, grams, at in features(batch.column(0)):
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(low, high - low), w.binary_column(grams, at)], ["label", "grams"])


def fit(texts: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 20, seed: int = 5) -> QualityModel:
    """Fit the model to n-gram sets and their labels (1 good, 0 poor).

    A fifth of the texts is kept aside to turn margins into probabilities.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    aside, used = order[: len(order) // 5], order[len(order) // 5 :]
    size = 1 << FEATURE_BITS
    counts = np.ones((2, size))
    for i in used:
        counts[labels[i], texts[i]] += 1  # a text has each n-gram once
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    def scaled(i: int) -> np.ndarray:
        return ratio[texts[i]] / max(1, np.sqrt(len(texts[i])))

    weights, bias = np.zeros(size), 0.0
    multipliers = np.zeros(len(texts))
    squares = {i: (v := scaled(i)) @ v + 1 for i in used}
    limits = cost * len(used) / (2 * np.bincount(labels[used], minlength=2).clip(1))  # rare labels weigh as much
    for _ in range(rounds):
        for i in random.permutation(used):
            sign, value = 1.0 if labels[i] else -1.0, scaled(i)
            slack = sign * (value @ weights[texts[i]] + bias) - 1
            new = min(max(multipliers[i] - slack / squares[i], 0.0), limits[labels[i]])
            change = sign * (new - multipliers[i])
            if change:
                weights[texts[i]] += change * value
                bias += change
                multipliers[i] = new
    margins = np.array([scaled(i) @ weights[texts[i]] + bias for i in aside])
    slope, shift = calibrate(margins, labels[aside])
    return QualityModel((slope * ratio * weights).astype(np.float32), slope * bias + shift)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's method."""
    slope, shift = 1.0, 0.0
    if not len(margins):
        return slope, shift
    ones = labels.sum()
    goal = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        x = np.stack([margins, np.ones_like(margins)])
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - goal))
        slope, shift = slope - np.clip(step[0], -1, 1), shift - np.clip(step[1], -1, 1)
    return max(slope, 0.05), shift


def score_texts(column: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability that each text is good; a text without n-grams gets the model's prior."""
    out = np.empty(len(column))
    for low, high, grams, at in features(column):
        sums = np.concatenate([[0.0], np.cumsum(model.weights[grams], dtype=np.float64)])
        margin = (sums[at[1:]] - sums[at[:-1]]) / np.sqrt(np.maximum(1, np.diff(at))) + model.intercept
        out[low:high] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    return out


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += [np.frombuffer(x.as_buffer(), dtype=np.int32) for x in batch.column(1)]
        labels += batch.column(0).to_pylist()
    if texts:
        model = fit(texts, np.array(labels))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([float(model.intercept)])], ["weights", "intercept"])


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """A model fitted to at most ``most`` documents that ``labels`` (``doc_id, quality``) marks.

    Without labels every text gets the same score, one half. One task fits the model, and only
    its weights come to the driver.
    """
    sample = training_sample(docs, labels, "quality", most).mapInArrow(_extract, "label int, grams binary")
    ordered = sample.repartition(1).sortWithinPartitions("grams", "label")  # tasks end in any order
    model = ordered.mapInArrow(_fit, "weights binary, intercept double").first()
    if not model:
        return QualityModel(np.zeros(1 << FEATURE_BITS, dtype=np.float32), 0.0)
    return QualityModel(np.frombuffer(model["weights"], dtype=np.float32), model["intercept"])


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array(score_texts(batch.column(2), model))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), scores], ["doc_id", "held_out", "score"])


def _good_rows(batches: Iterator[pa.RecordBatch], model: QualityModel, text: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(score_texts(batch.column(text), model) >= least))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; a null text counts as empty."""
    rows = docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "text")
    scored = rows.mapInArrow(partial(_score, model=model), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, columns unchanged."""
    return docs.mapInArrow(partial(_good_rows, model=model, text=docs.columns.index(text_column), least=least), docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, by a model fitted to the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_scores(docs, train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
