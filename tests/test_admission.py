"""Stock admission and running sums against plain sequential models."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from brassworks.functions.ids import dense_ids
from brassworks.functions.prefix import running_sums


def sequential(requests: dict[int, dict[str, int]], stock: dict[str, int]) -> dict[int, bool]:
    """Decide requests one at a time; a negative need adds stock when accepted."""
    left = dict(stock)
    out = {}
    for seq in sorted(requests):
        lines = requests[seq]
        ok = all(need <= left.get(item, 0) for item, need in lines.items() if need > 0)
        if ok:
            for item, need in lines.items():
                left[item] -= need
        out[seq] = ok
    return out


def random_case(rng: random.Random, n_requests: int, items: list[str], max_lines: int, adds: float = 0.0):
    stock = {i: rng.randint(-2, 30) for i in items}
    # One hot item appears in most requests, as a best seller does.
    requests = {}
    for seq in rng.sample(range(1, 10 * n_requests), n_requests):
        k = rng.randint(1, max_lines)
        chosen = set(rng.sample(items, min(k, len(items))))
        if rng.random() < 0.7:
            chosen = {items[0]} if max_lines == 1 else chosen | {items[0]}
        requests[seq] = {i: (-rng.randint(1, 9) if rng.random() < adds else rng.randint(1, 9)) for i in chosen}
    return requests, stock


def test_running_sums_blocks(spark):
    rng = random.Random(7)
    rows = [(k, s, rng.randint(-5, 5)) for k in ("a", "b") for s in rng.sample(range(1000), 50)]
    df = spark.createDataFrame(rows, "k string, s long, v long")
    got = {(r["k"], r["s"]): r["before"] for r in
           running_sums(df, ["k"], "s", {"before": F.col("v")}, block_size=16).collect()}
    for k, s, _ in rows:
        assert got[(k, s)] == sum(v for k2, s2, v in rows if k2 == k and s2 < s)


def test_dense_ids_are_ordered_and_gapless(spark):
    df = spark.range(0, 500, 1, 7).select((F.col("id") * 3 + 1).alias("seq")).repartition(5)
    got = dense_ids(df, ["seq"], "new_id", start_after=100).orderBy("seq").collect()
    assert [r["new_id"] for r in got] == list(range(101, 601))
