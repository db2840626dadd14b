"""Mixing sources to target weights by min-cost flow.

A document may belong to several sources. Documents are aggregated by the set
of sources they belong to (their pattern); a min-cost flow routes the words of
each pattern to the sources' quotas, where every further repetition of the same
words costs more, so nothing is repeated while unused words remain. Each
pattern then yields its share as documents in seeded order.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.llm.common import stream_offsets
from barlab.session import materialize

Pattern = tuple[str | None, ...]


def capped_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Words wanted of each source: ``share`` of all words split by weight, none above ``most`` times its size.

    Sources in code-point order, null last, take the weights in turn. What a
    capped source cannot take is split anew among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in order if s in open_)
        full = [s for s in order if s in open_ and weight[s] * unit > most * sizes[s]]
        if not full:
            return {s: out[s] if s in out else weight[s] * unit for s in order}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
            open_.remove(s)
    return {s: out[s] for s in order}


def route_words(supply: dict[Pattern, int], quotas: dict[str | None, int], repeats: int) -> dict[Pattern, dict[str | None, int]]:
    """Words that each pattern gives to each of its sources, by successive cheapest augmenting paths.

    The k-th repetition of a pattern's words costs k per word: marginal costs
    rise, so the flow is convex in repetitions. Quotas that the patterns cannot
    meet are met as far as possible.
    """
    start, end = "start", "end"
    edges: list[list] = []  # to, capacity left, cost; edge i ^ 1 is the reverse of i
    out: dict = {}

    def link(a, b, capacity: int, cost: int) -> None:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(edges))
            edges.append([y, c, w])

    for pattern, words in supply.items():
        for k in range(repeats):
            link(start, ("pattern", pattern), words, k)
        for source in dict.fromkeys(pattern):
            link(("pattern", pattern), ("source", source), repeats * words, 0)
    for source, quota in quotas.items():
        link(("source", source), end, quota, 0)
    while True:
        cost, via, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for i in out.get(a, ()):
                b, capacity, w = edges[i]
                if capacity > 0 and cost[a] + w < cost.get(b, math.inf):
                    cost[b], via[b] = cost[a] + w, i
                    queue.append(b)
        if end not in via:
            break
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = edges[via[at] ^ 1][0]
        flow = min(edges[i][1] for i in path)
        for i in path:
            edges[i][1] -= flow
            edges[i ^ 1][1] += flow
    return {
        p: {edges[i][0][1]: edges[i ^ 1][1] for i in out[("pattern", p)] if edges[i][0] != start and edges[i ^ 1][1]}
        for p in supply
    }


def mix_sources(
    docs: DataFrame, key: str, size: str, sources: str, quotas: dict[str | None, int], repeats: int = 2, seed: int = 0
) -> DataFrame:
    """Adds ``taken``, the words the mix takes of each document, to ``key``, ``size`` and ``sources`` (an array).

    A pattern's documents stand in an order drawn from ``seed`` and the key and
    are read round and round until the pattern's words are used: at most one
    document per pattern is cut. Only the words per pattern, one row for each set
    of sources that occurs, reach the driver. Equal seeds and rows give equal
    results. Documents with a null key share one place in the order and follow
    by size. Empty documents and an empty table take nothing.
    """
    rows = materialize(docs.select(
        F.col(key).alias("_key"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
        F.array_sort(F.array_distinct(F.col(sources))).alias("_pattern"),
    ).withColumn("_order", F.xxhash64("_key", F.lit(seed))), "mixing")
    supply = {tuple(r[0]): r[1] for r in rows.groupBy("_pattern").agg(F.sum("_size")).collect()}
    routed = {p: sum(to.values()) for p, to in route_words(supply, quotas, repeats).items()}
    plan = docs.sparkSession.createDataFrame(
        [(list(p), supply[p], routed[p]) for p in supply], "_of array<string>, _supply long, _routed long")
    placed = stream_offsets(rows, "_pattern", "_size", ["_order", "_key", "_size"])
    whole = F.expr("_routed div greatest(_supply, 1L)")
    cut = F.greatest(F.lit(0), F.least(F.col("_size"), F.col("_routed") - whole * F.col("_supply") - F.col("_offset")))
    return placed.join(plan, F.col("_pattern") == F.col("_of")).select(
        F.col("_key").alias(key), F.col("_size").alias(size), F.col("_pattern").alias(sources),
        (whole * F.col("_size") + cut).alias("taken"),
    )
