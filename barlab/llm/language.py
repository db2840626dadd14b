"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over a window of bytes, each keeps its largest
response, and a softmax layer names the language. The network is trained in
numpy on a bounded sample of labelled texts and applied to every window of
every text; a text gets the mean of its windows' probabilities.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)


def has_letter(text: str) -> bool:
    """Whether a text has a letter; figures such as ½, ² and ① are none."""
    return any(map(str.isalpha, text))


def windows(text: str) -> np.ndarray:
    """The bytes of a text in lower case, in windows that overlap so that no filter misses a place."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    step = WINDOW - max(WIDTHS) + 1
    n = max(1, -(-(len(data) - max(WIDTHS) + 1) // step))
    padded = np.zeros((n - 1) * step + WINDOW, dtype=np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


def drawn(text: str, most: int) -> list[bytes]:
    """At most ``most`` windows from anywhere in a text, drawn by a hash of it."""
    found = windows(text)
    draw = np.random.default_rng(zlib.crc32(text.encode("utf-8", "replace"))).permutation(len(found))[:most]
    return [found[i].tobytes() for i in np.sort(draw)]


@dataclass
class Network:
    """Filters by width (places x 256 bytes x filters), and the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Largest response of each filter in each window, and where it lies."""
        best, where = [], {}
        for width, table in self.filters.items():
            n = WINDOW - width + 1
            response = table[0][x[:, :n]]
            for j in range(1, width):
                response += table[j][x[:, j : n + j]]
            where[width] = response.argmax(axis=1)
            best.append(np.take_along_axis(response, where[width][:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), where

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Probability of each language per window."""
        z = np.maximum(self.pooled(x)[0], 0) @ self.out + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its probability; ``und`` and 0 for texts without a letter."""
        known = [i for i, t in enumerate(texts) if t and has_letter(t)]
        found = [("und", 0.0)] * len(texts)
        batch, sizes, owners = [], [], []

        def flush() -> None:
            x = np.concatenate(batch)
            p = np.concatenate([self.probabilities(x[a : a + 1024]) for a in range(0, len(x), 1024)])
            mean = np.add.reduceat(p, np.cumsum([0, *sizes[:-1]]), axis=0) / np.array(sizes)[:, None]
            for i, row in zip(owners, mean, strict=True):
                found[i] = (self.languages[int(row.argmax())], min(1.0, float(row.max())))
            for held in (batch, sizes, owners):
                held.clear()

        for i in known if self.languages else ():
            batch.append(windows(texts[i]))
            sizes.append(len(batch[-1]))
            owners.append(i)
            if sum(sizes) > 4096:
                flush()
        if batch:
            flush()
        return found


def train(found: list[bytes], labels: list[str], filters: int = 8, epochs: int = 8, most: int = 6000, seed: int = 0) -> Network:
    """Trains the network with Adam on at most ``most`` labelled windows."""
    rng, names = np.random.default_rng(seed), sorted(set(labels))
    rows = [(np.frombuffer(w, np.uint8), names.index(label)) for w, label in zip(found, labels, strict=True)]
    rows = [rows[i] for i in rng.permutation(len(rows))[:most]]
    net = Network(names, {w: rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS},
                  rng.normal(0, 0.1, (filters * len(WIDTHS), len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    if len(names) < 2:
        return net
    x, y = np.stack([r[0] for r in rows]), np.array([r[1] for r in rows])
    weights = [*net.filters.values(), net.out, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            step += 1
            best, where = net.pooled(x[at])
            hidden = np.maximum(best, 0)
            z = hidden @ net.out + net.bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(at)), y[at]] -= 1
            p /= len(at)
            back = (p @ net.out.T) * (best > 0)
            slopes = []
            for i, (width, table) in enumerate(net.filters.items()):
                slope = np.zeros_like(table)
                for j in range(width):
                    byte = np.take_along_axis(x[at], where[width] + j, axis=1)
                    np.add.at(slope[j], (byte, np.arange(filters)[None]), back[:, i * filters : (i + 1) * filters])
                slopes.append(slope)
            for w, m, v, g in zip(weights, first, second, [*slopes, hidden.T @ p, p.sum(axis=0)], strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def fit(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", examples: int = 800, per_text: int = 8, most: int = 6000,
) -> Network:
    """Trains on about ``examples`` documents of each language, drawn by a hash of the key; others are ignored.

    Each gives at most ``per_text`` windows, drawn from its whole text, so that
    long texts do not outweigh short ones; ``most`` bounds the windows of all languages.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, examples / n))])
    draw = F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1_000_000)) / 1e6

    @F.pandas_udf("array<binary>")
    def some(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: drawn(t, per_text))

    rows = labelled.filter(draw < share[F.col(lang)]).select(
        F.col(key).alias("k"), F.col(lang).alias("l"), F.explode(some(text)).alias("w")).toPandas()
    rows = rows.sort_values(["k", "w"])
    return train(rows["w"].tolist(), rows["l"].tolist(), most=most)


def with_language(docs: DataFrame, network: Network, text: str = "text", into: str = "language") -> DataFrame:
    """Adds the struct ``into`` with ``lang`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.identify(texts.tolist()), columns=["lang", "score"])

    return docs.withColumn(into, of(F.col(text)))
