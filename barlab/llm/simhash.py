"""SimHash near-duplicates, found by the general pigeonhole principle.

If two 64-bit fingerprints differ in at most d bits and the bits are dealt into
m parts with thresholds t that add up to d - m + 1, then in some part they
differ in at most t bits. Correlated bits share a part, so the parts are nearly
independent, and a dynamic programme gives each part the threshold that keeps
the estimated number of candidates lowest. Candidates that meet in a part are
verified by their exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.llm.components import components
from barlab.session import materialize

BITS = 64


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit number: majority bits of the XXH64 of its word shingles.

    A-Z are lower-cased. Shorter texts are one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64) + 1)
    starts = np.concatenate(([0], ends))[: max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for lo in range(0, len(starts), 8192):
        part = [digest(joined[a:b], seed) for a, b in zip(starts[lo : lo + 8192], ends[lo : lo + 8192], strict=True)]
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    major = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(major.view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str, into: str, shingle: int = 4, seed: int = 42) -> DataFrame:
    """Adds the column ``into`` with the fingerprint of ``text``."""

    @F.pandas_udf("long")
    def of(texts):
        return texts.map(lambda t: fingerprint(t, shingle, seed)).astype("int64")

    return docs.withColumn(into, of(F.col(text)))


def _agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each two bits, in how many both are set: 64 x 64 counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for b in batches:
            bits = np.unpackbits(b.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([both.ravel().tolist()])], names=["n", "both"])

    rows = prints.select("print").mapInArrow(count, "n long, both array<double>")
    sums = rows.select("n", F.posexplode("both")).groupBy("pos").agg(F.sum("n"), F.sum("col")).collect()
    table = np.zeros(BITS * BITS)
    for pos, _, s in sums:
        table[pos] = s
    return (sums[0][1] if sums else 0), table.reshape(BITS, BITS)


def _parts(n: int, both: np.ndarray, m: int) -> list[list[int]]:
    """Deals the bits into ``m`` parts of equal size, each grown from one bit by the bits most correlated with it."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    alike = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for i in range(m):
        part = [free.pop(0)]
        while len(part) < (BITS * (i + 1)) // m - (BITS * i) // m:
            part.append(free.pop(int(np.argmax(alike[np.ix_(part, free)].sum(axis=0)))))
        out.append(sorted(part))
    return out


def _costs(n: int, p: np.ndarray, part: list[int], most: int) -> list[float]:
    """Estimated work of probing a part with thresholds -1 (never) to ``most``: keys written plus candidates met."""
    differ = np.zeros(len(part) + 1)
    differ[0] = 1.0
    for b in part:
        q = 2 * p[b] * (1 - p[b])
        differ[1:] = differ[1:] * (1 - q) + differ[:-1] * q
        differ[0] *= 1 - q
    keys = np.cumsum([math.comb(len(part), t) for t in range(most + 1)])
    return [0.0] + [40.0 * n * (keys[t] + (t > 0)) + n * n / 2 * differ[: t + 1].sum() for t in range(most + 1)]


def plan(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe and their thresholds, chosen for the lowest estimated work over 1 to d + 1 parts."""
    p, best = np.diag(both) / max(n, 1), (math.inf, [])
    for m in range(2, distance + 2):
        parts, most = _parts(n, both, m), min(distance - m + 1, 2)
        found = {0: (0.0, [])}  # thresholds plus one used so far: lowest work and the choice
        for part in parts:
            costs, nxt = _costs(n, p, part, most), {}
            for used, (work, chosen) in found.items():
                for t in range(-1, most + 1):
                    option = (work + costs[t + 1], [*chosen, t])
                    if used + t + 1 not in nxt or option < nxt[used + t + 1]:
                        nxt[used + t + 1] = option
            found = nxt
        if distance + 1 in found and found[distance + 1][0] < best[0]:
            best = (found[distance + 1][0], list(zip(parts, found[distance + 1][1], strict=True)))
    return [(part, t) for part, t in best[1] if t >= 0]


def _signed(*bits: int) -> int:
    """The signed 64-bit number with these bits set."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def _keys(parts: list[tuple[list[int], int]]) -> Column:
    """All (part, value, own) keys of a fingerprint: its own value in each part, and those within the threshold."""
    out = []
    for i, (part, t) in enumerate(parts):
        flips = [0] + [_signed(*c) for k in range(1, t + 1) for c in combinations(part, k)]
        out.append(
            f"transform(array({', '.join(f'{f}L' for f in flips)}),"
            f" (f, j) -> struct({i} AS part, (print & {_signed(*part)}L) ^ f AS value, j = 0 AS own))")
    return F.expr(f"concat({', '.join(out)})")


def _forest(ids: np.ndarray, prints: np.ndarray, own: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows of a group within ``distance``, without those that only close a circle.

    Rows come sorted by group. Each row meets the k-th row after it, for all rows at once.
    """
    _, node = np.unique(ids, return_inverse=True)
    label, out = np.arange(len(ids)), [np.zeros((2, 0), dtype=np.int64)]
    ends = np.searchsorted(group, group, side="right")
    i, k = np.arange(len(ids)), 1
    while len(i := i[i + k < ends[i]]):
        j = i + k
        near = (own[i] | own[j]) & (np.bitwise_count((prints[i] ^ prints[j]).view(np.uint64)) <= distance)
        a, b = node[i[near]], node[j[near]]
        apart = label[a] != label[b]
        if apart.any():
            out.append(np.stack([ids[i[near][apart]], ids[j[near][apart]]]))
            a, b = a[apart], b[apart]
            while (label[a] != label[b]).any():
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                while (label[label] != label).any():
                    label = label[label]
        k += 1
    return tuple(np.concatenate(out, axis=1))


def _links(prints: DataFrame, parts: list[tuple[list[int], int]], distance: int, crowd: int) -> DataFrame:
    """Links ``u, v`` between ids whose fingerprints differ in at most ``distance`` bits, enough to join their groups."""
    keyed = prints.select("id", "print", F.inline(_keys(parts)))
    crowded = materialize(
        keyed.groupBy(F.col("part").alias("p"), F.col("value").alias("w")).agg(F.count("*").alias("n")).filter(F.col("n") > crowd)
        .select("p", "w", F.ceil(2 * F.col("n") / crowd).cast("int").alias("chunks")), "crowded-keys")
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks"))
    meets = F.transform(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1), lambda x: F.struct(
        F.least(x, F.coalesce(chunk, F.lit(0))).alias("a"), F.greatest(x, F.coalesce(chunk, F.lit(0))).alias("b")))
    dealt = (
        keyed.join(crowded, (F.col("part") == F.col("p")) & (F.col("value") == F.col("w")), "left")
        .select("id", "print", "own", "part", "value", F.inline(meets))
        .select("id", "print", "own", F.xxhash64("part", "value", "a", "b").alias("meeting"))
        .repartition("meeting").sortWithinPartitions("meeting", "id")
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def found(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            u, v = _forest(*rows, distance)
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

        for b in batches:
            if not b.num_rows:
                continue
            held.append(tuple(b.column(i).to_numpy(zero_copy_only=False) for i in range(4)))
            rows = tuple(map(np.concatenate, zip(*held, strict=True)))
            done = np.searchsorted(rows[3], rows[3][-1])  # the last group may go on in the next batch
            held = [tuple(x[done:] for x in rows)]
            if done:
                yield found(tuple(x[:done] for x in rows))
        if held:
            yield found(held[0])

    return dealt.mapInArrow(probe, "u long, v long")


def near_duplicates(docs: DataFrame, key: str, fingerprints: str, distance: int = 4, crowd: int = 2000) -> DataFrame:
    """``fingerprint, component_id`` for each distinct value of the column ``fingerprints``.

    ``component_id`` is the smallest ``key`` that can be reached over links of at
    most ``distance`` differing bits. Copies share a fingerprint and cost nothing
    beyond the first. Keys that more than ``crowd`` fingerprints share are dealt
    to many tasks by pairs of chunks, so no candidate is dropped. Rows with a
    null key take no part. An empty table gives no rows.
    """
    prints = materialize(
        docs.filter(F.col(key).isNotNull()).groupBy(F.col(fingerprints).alias("print")).agg(F.min(key).cast("long").alias("id")),
        "fingerprints")
    n, both = _agreement(prints)
    joined = components(_links(prints, plan(n, both, distance), distance, crowd))
    return prints.join(joined, F.col("id") == F.col("node"), "left").select(
        F.col("print").alias("fingerprint"), F.coalesce("component", "id").alias("component_id"))
