"""Accepting or rejecting URLs by rules, and by how they are spelled where no rule fits.

The URLs that rules decide train two smoothed character models of variable order, one on the
accepted and one on the rejected. Another URL is judged by the difference of their
log-likelihoods per character, against the threshold that parts the rule-decided URLs best
that neither model has seen. What the rules look for is hidden from the models, which would
otherwise only learn the rules again.

All counts stay in a table. Contexts that end in the same ``SPLIT`` characters are evaluated in
one task, and every distinct run of characters gets its difference once; the URLs look it up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brassworks.llm import words as w
from brassworks.llm.bytegrams import END, Counter, codes, most_frequent
from brassworks.llm.context_tree import Lookup, code_levels
from brassworks.llm.text import lower_ascii
from brassworks.session import cut_lineage


class Rule(NamedTuple):
    """Decides the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

ORDER = 4
SPLIT = 2  # characters of context from which on contexts are spread over tasks; the shorter ones are few
TASK_CODES = 300_000  # distinct runs of characters that a task evaluates, on average
FREQUENT_CODES = 1_000_000  # runs whose differences are sent to all tasks; those of the others are joined
BINS = 400  # of the difference per character, from -2 to 2

BLOCKED, ALLOWED, UNLEARNT = 0, 1, 2  # kinds of URLs that are counted

Levels = list[tuple[np.ndarray, np.ndarray]]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of a URL; both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return lower_ascii(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as ``name, verdict``; null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest one last, around the others
        fits = F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def spelling(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """What the models read of a URL: without the end of its host and the start of its path that any rule names."""
    either = lambda names: "|".join(f"\\Q{name}\\E" for name in sorted(set(names), key=len, reverse=True))
    if rules:
        host_left = F.regexp_replace(host, f"(^|\\.)({either(r.host for r in rules)})$", "")
        path_left = F.regexp_replace(path, f"^({either([*(r.path for r in rules), '/'])})", "")
    else:
        host_left, path_left = host, F.regexp_replace(path, "^/", "")
    return F.when((host == "") & (path == ""), "").otherwise(F.concat(host_left, F.lit("/"), path_left))


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all characters of the URLs, each with those before it, and the URLs' offsets."""
    data, offsets = w.text_buffer(column)
    number = np.arange(len(offsets))
    stream = np.full(len(data) + ORDER * (len(offsets) - 1), END, dtype=np.uint8)
    real = np.ones(len(stream), dtype=bool)
    start = offsets + ORDER * number
    real[(start[:-1, None] + np.arange(ORDER)).ravel()] = False
    stream[real] = data
    return codes(stream, ORDER + 1)[real], offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = Counter()
    for batch in batches:
        kinds = batch.column(1).to_numpy(zero_copy_only=False)
        for kind in (BLOCKED, ALLOWED, UNLEARNT):
            counter.add(kind, _codes(batch.column(0).filter(pa.array(kinds == kind)))[0])
        yield from counter.batches()
    yield from counter.batches(last=True)


def log_likelihood(levels: Levels, wanted: np.ndarray) -> np.ndarray:
    """Logarithm of each code's last character after those before it.

    A context trusts its own counts the more, the fewer different characters follow it, and
    leaves the rest to the next shorter one; without any, all 256 bytes are equally likely.
    """
    chance = np.full(len(wanted), 1 / 256)
    for depth, (keys, counts) in enumerate(levels):
        if not len(keys):
            continue
        own = wanted & np.uint64((1 << 8 * (depth + 1)) - 1)
        context, first = np.unique(keys >> np.uint64(8), return_index=True)
        total, kinds = np.add.reduceat(counts, first), np.diff(np.append(first, len(keys)))
        at = np.minimum(np.searchsorted(context, own >> np.uint64(8)), len(context) - 1)
        known = context[at] == own >> np.uint64(8)
        place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        seen = np.where(keys[place] == own, counts[place], 0)
        chance = np.where(known, (seen + kinds[at] * chance) / (total[at] + kinds[at]), chance)
    return np.log(chance)


def _values(batches: Iterator[pa.RecordBatch], short: list[Levels]) -> Iterator[pa.RecordBatch]:
    """The difference that each code makes; a task has all codes with the same last ``SPLIT`` characters of context."""
    columns = list(zip(*[[c.to_numpy() for c in batch.columns] for batch in batches])) or [[np.zeros(0, np.int64)]] * 4
    keys, blocked, allowed, n = (np.concatenate(c) for c in columns)
    keys = keys.astype(np.uint64)
    chances = []
    for levels, counts in zip(short, (blocked, allowed)):
        longer = code_levels(keys[counts > 0], counts[counts > 0], range(SPLIT, ORDER + 1))
        chances.append(log_likelihood([*levels, *longer], keys))
    values = (chances[ALLOWED] - chances[BLOCKED]).astype(np.float32)
    for low in range(0, len(keys), 200_000):
        part = slice(low, low + 200_000)
        yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(n[part]), pa.array(values[part])], ["key", "n", "value"])


def code_differences(counts: DataFrame) -> DataFrame:
    """``key, n, value``: log-likelihood as part of an accepted URL less that of a rejected one, for every code.

    ``counts`` has every code once (``key, blocked, allowed, n``).
    """
    spread = counts.repartition(counts.count() // TASK_CODES + 1, F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SPLIT) - 1)))
    few = counts.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * SPLIT) - 1)).alias("key"))  # 65,536 at most
    few = few.agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")).toArrow()
    keys, short = few["key"].to_numpy().astype(np.uint64), []
    for kind in ("blocked", "allowed"):
        n = few[kind].to_numpy()
        short.append(code_levels(keys[n > 0], n[n > 0], range(SPLIT)))
    return cut_lineage(spread.mapInArrow(partial(_values, short=short), "key long, n long, value float"))


def _differences(batches: Iterator[pa.RecordBatch], codes: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by its length, the sum of its known differences and the codes left to join."""
    lookup = Lookup(codes, values)
    for batch in batches:
        wanted, offsets = _codes(batch.column(batch.num_columns - 1))
        value, lost = lookup(wanted)
        sums = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
        rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(lost, offsets).astype(np.int32)), pa.array(wanted[lost].view(np.int64)))
        found = [pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums[offsets[1:]] - sums[offsets[:-1]]), rare]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "length", "sum", "rare"])


def _threshold(judged: DataFrame) -> float:
    """The difference that parts allowed from blocked URLs with the highest mean recall of both."""
    place = F.least(F.greatest(F.floor((F.col("difference") + 2) * (BINS / 4)), F.lit(0)), F.lit(BINS - 1)).cast("int")
    counts = np.zeros((2, BINS))
    for allowed, at, n in judged.groupBy("allowed", place.alias("at")).count().collect():
        counts[int(allowed), at] = n
    if not counts.sum(axis=1).all():
        return 0.0
    share = np.cumsum(counts / counts.sum(axis=1, keepdims=True), axis=1)
    gain = share[0] - share[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((best[0] + best[-1] + 2) / 2 * 4 / BINS - 2)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A verdict for every row: ``page_id, host, path, rule, verdict, difference``.

    ``rule`` names the longest fitting rule, which decides; where it is null, the character
    models do. A null URL, or one without ``://``, is judged as an empty text, whose difference
    is 0. Without any allowed or any blocked URL to learn from, the threshold is 0.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    parts = parts.withColumn("text", spelling(F.col("host"), F.col("path"), rules))
    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    kind = F.when(F.col("found").isNull() | aside, UNLEARNT).when(F.col("found.verdict") == "allow", ALLOWED).otherwise(BLOCKED)
    counts = parts.select("text", kind.alias("kind")).mapInArrow(_count, "kind int, key long, n long")
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    counts = counts.groupBy("key").agg(of(BLOCKED).alias("blocked"), of(ALLOWED).alias("allowed"), F.sum("n").alias("n"))
    values = code_differences(cut_lineage(counts))

    common, least = most_frequent(values.withColumn("entries", F.lit(1)), FREQUENT_CODES)
    common = common.select("key", "value").toArrow().sort_by("key")
    compare = partial(_differences, codes=common["key"].to_numpy().astype(np.uint64), values=common["value"].to_numpy())
    columns = parts.select("page_id", "host", "path", "found.name", "found.verdict", aside.alias("aside"), "text")
    scored = columns.mapInArrow(compare, "page_id long, host string, path string, rule string, ruled string, aside boolean, "
                                         "length long, sum double, rare array<long>")
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("key")).join(values.filter(F.col("n") < least), "key")
    rare = rare.groupBy("row").agg(F.sum("value").alias("more"))
    total = F.col("sum") + F.coalesce("more", F.lit(0.0))
    judged = scored.join(rare, "row", "left").withColumn("difference", total / F.greatest("length", F.lit(1)))
    threshold = _threshold(judged.filter("aside and ruled is not null").select((F.col("ruled") == "allow").alias("allowed"), "difference"))
    own = F.when(F.col("difference") >= threshold, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "difference")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
