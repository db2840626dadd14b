"""A causal self-attention language model over subword ids, in numpy.

Attention over the tokens before a position mixes a few experts; each expert is
a table of next-token probabilities given the last token. So the model learns
from context which language and kind of text it reads, and its probabilities
sum to one without a large output layer. Contexts are windows of two blocks:
every token is scored once, in the second block, and sees the whole first one.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

BLOCK = 16
#: Bound of the logits, so that their exponentials and sums stay within 32-bit floats.
LARGE = 30


def with_before(blocks: np.ndarray) -> np.ndarray:
    """Each block behind the one that stands before it."""
    return np.concatenate([np.roll(blocks, 1, axis=0), blocks], axis=1)


@dataclass
class Attention:
    """Query, key and value tables by token, position bias, direct gate by token, and the experts' tables."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    direct: np.ndarray
    distance: np.ndarray
    experts: np.ndarray  # last token x next token x expert

    def weights(self) -> list[np.ndarray]:
        """All that the attention learns."""
        return [self.query, self.key, self.value, self.direct, self.distance]

    def moved(self, by: np.ndarray) -> Attention:
        """A copy whose attention weights, one after the other, differ by so much."""
        weights, ends = self.weights(), np.cumsum([w.size for w in self.weights()])
        steps = np.split(np.broadcast_to(by, ends[-1]), ends[:-1])
        query, key, value, direct, distance = [w + d.reshape(w.shape).astype(np.float32) for w, d in zip(weights, steps, strict=True)]
        return replace(self, query=query, key=key, value=value, direct=direct, distance=distance)

    def closest(self, texts: list[np.ndarray]) -> np.ndarray:
        """The expert whose table alone fits each text best."""
        sizes, ids = np.array([len(t) for t in texts]), np.concatenate(texts)
        starts = np.cumsum(sizes) - sizes
        before = np.roll(ids, 1)
        before[starts] = len(self.query) - 1
        return np.add.reduceat(np.log(self.experts[before, ids]), starts).argmax(axis=1)

    def gate(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Weights of the experts at each place of blocks of tokens, the attention and its row sums.

        ``first`` marks blocks that start a text. The block before each block must stand before it in ``tokens``.
        """
        scores = self.query[tokens] @ with_before(self.key[tokens]).transpose(0, 2, 1)
        np.clip(scores, -LARGE, LARGE, out=scores)
        scores += self.distance[LAG]
        scores += np.where(first, -1e9, 0).astype(np.float32)[:, None, None] * (np.arange(2 * BLOCK) < BLOCK)
        a = np.exp(scores, out=scores)
        mixed = a @ with_before(np.column_stack([self.value, np.ones(len(self.value), np.float32)])[tokens])
        total = mixed[:, :, -1:]
        g = mixed[:, :, :-1] / total + self.direct[tokens]
        g = np.exp(np.clip(g, -LARGE, LARGE, out=g), out=g)
        g /= (g.reshape(-1, g.shape[2]) @ np.ones(g.shape[2], np.float32)).reshape(total.shape)
        return g, a, total

    def log10(self, texts: list[np.ndarray], among: np.ndarray | None = None) -> np.ndarray:
        """log10 probability of every token of the texts, one text after the other.

        Texts are ids that end with the end token, which also stands before them.
        With ``among``, a second row holds the log10 probability that one of these tokens stands there.
        """
        shared = None if among is None else self.experts[:, among].sum(1)
        tokens, targets, first, _ = blocks(texts, len(self.query) - 1)
        out, step = [], 2048
        for lo in range(0, len(tokens), step):
            back = max(0, lo - 1)
            g = self.gate(tokens[back : lo + step], first[back : lo + step])[0][lo - back :]
            t, y = tokens[lo : lo + step], targets[lo : lo + step]
            p = np.einsum("btk,btk->bt", g, self.experts[t, np.maximum(y, 0)])
            if shared is not None:
                p = np.stack([p, np.einsum("btk,btk->bt", g, shared[t])])
            out.append(np.log10(np.maximum(p[..., y >= 0], 1e-30)))
        return np.concatenate(out, axis=-1)


#: How far back each place of the context lies from each place of the block; 2 * BLOCK for places ahead.
_back = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None]
LAG = np.where(_back < 0, 2 * BLOCK, _back)


def blocks(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, ...]:
    """Texts cut into blocks: tokens, next tokens (-1 past the end), whether a block starts its text, and its text."""
    sizes = np.array([len(t) for t in texts])
    rows = -(-sizes // BLOCK)
    tokens = np.full(rows.sum() * BLOCK, end, dtype=np.int32)
    targets = np.full(rows.sum() * BLOCK, -1, dtype=np.int32)
    starts = (np.cumsum(rows) - rows) * BLOCK
    for at, t in zip(starts.tolist(), texts, strict=True):
        targets[at : at + len(t)] = t
        tokens[at + 1 : at + len(t)] = t[:-1]
    first = np.zeros(len(tokens) // BLOCK, dtype=bool)
    first[starts // BLOCK] = True
    return tokens.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), first, np.repeat(np.arange(len(texts)), rows)


class Learner:
    """Trains a copy of a model's attention with Adam, some blocks at a time; the experts' tables stay as they are."""

    def __init__(self, model: Attention, rate: float = 0.02) -> None:
        self.model, self.rate, self.steps = model.moved(np.zeros(1, np.float32)), rate, 0
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]

    def read(self, texts: list[np.ndarray], step: int = 512) -> None:
        """Learns from every token of the texts once."""
        tokens, targets, first, _ = blocks(texts, len(self.model.query) - 1)
        for lo in range(0, len(tokens), step):
            self.see(tokens[lo : lo + step], targets[lo : lo + step], first[lo : lo + step])

    def see(self, t: np.ndarray, y: np.ndarray, first: np.ndarray) -> None:
        """One step on blocks of tokens ``t`` and their next tokens ``y``; ``first`` marks blocks that start a text."""
        model, first = self.model, first.copy()
        first[0] = True  # its block before is not here
        g, a, total = model.gate(t, first)
        a /= total
        p = g * model.experts[t, np.maximum(y, 0)]
        dg = (g - p / np.maximum(p.sum(axis=2, keepdims=True), 1e-30)) * ((y >= 0) / np.float32(max(1, (y >= 0).sum())))[:, :, None]
        da = dg @ with_before(model.value[t]).transpose(0, 2, 1)
        ds = a * (da - (a * da).sum(axis=2, keepdims=True))
        slopes = np.concatenate([
            ds @ with_before(model.key[t]), _of_context(ds.transpose(0, 2, 1) @ model.query[t]), _of_context(a.transpose(0, 2, 1) @ dg), dg], axis=2)
        order = np.argsort(t.ravel().astype(np.uint16), kind="stable")  # few bits sort faster
        found, at = np.unique(t.ravel()[order], return_index=True)
        sums = np.zeros((len(model.query), slopes.shape[2]), np.float32)
        sums[found] = np.add.reduceat(slopes.reshape(t.size, -1)[order], at)
        distance = np.bincount(LAG.ravel(), weights=ds.sum(axis=0).ravel(), minlength=2 * BLOCK + 1).astype(np.float32)
        distance[-1] = 0
        self.steps += 1
        borders = np.cumsum([model.query.shape[1], model.key.shape[1], model.value.shape[1]])
        for w, (m, v), s in zip(model.weights(), self.moments, [*np.split(sums, borders, axis=1), distance], strict=True):
            m += 0.1 * (s - m)
            v += 0.01 * (s * s - v)
            w -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-9)


def _of_context(rows: np.ndarray) -> np.ndarray:
    """Rows for the places of contexts, summed for each block: its own context's second half and the next one's first."""
    return rows[:, BLOCK:] + np.roll(rows[:, :BLOCK], -1, axis=0)


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Experts' tables (last token x next token x expert) from counts of that shape."""
    pairs = counts.sum(axis=2)
    single = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    common = (pairs + 20 * single) / (pairs.sum(axis=1, keepdims=True) + 20)
    return ((counts + 30 * common[:, :, None]) / (counts.sum(axis=1, keepdims=True) + 30)).astype(np.float32)


def train(
    texts: list[np.ndarray], pairs: np.ndarray, experts: int = 6, width: int = 8, epochs: int = 4, seed: int = 0
) -> Attention:
    """Trains on texts that fit in memory (ids ending with the end token); ``pairs`` counts next tokens by last token.

    The experts come from expectation maximisation over the texts, smoothed by
    ``pairs``; the attention that weighs them is trained with Adam.
    """
    rng, n = np.random.default_rng(seed), len(pairs)
    single = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * n)
    common = (pairs + 20 * single) / (pairs.sum(axis=1, keepdims=True) + 20)
    tokens, targets, first, owner = blocks(texts, n - 1) if texts else (np.zeros((0, BLOCK), int),) * 4
    known = targets >= 0
    code, of = (tokens * n + np.maximum(targets, 0))[known], np.repeat(owner, BLOCK).reshape(-1, BLOCK)[known] if len(tokens) else owner.ravel()
    share = rng.dirichlet(np.ones(experts), size=max(1, len(texts)))
    for _ in range(12 if texts else 1):
        table = np.stack([np.bincount(code, weights=share[of, k] if len(code) else None, minlength=n * n) for k in range(experts)], axis=1)
        table = table.reshape(n, n, experts)
        table = (table + 30 * common[:, :, None]) / (table.sum(axis=1, keepdims=True) + 30)
        if texts:
            fit = np.stack([np.bincount(of, weights=np.log(table[:, :, k].ravel()[code]), minlength=len(texts)) for k in range(experts)], axis=1)
            fit = np.exp((fit - fit.max(axis=1, keepdims=True)) / 4)
            share = fit / fit.sum(axis=1, keepdims=True)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    model = Attention(start(n, width), start(n, width), start(n, experts), np.zeros((n, experts), np.float32),
                      np.append(np.zeros(2 * BLOCK), -1e9).astype(np.float32), table.astype(np.float32))
    learner = Learner(model)
    runs = [r for r in np.array_split(np.arange(len(tokens)), max(1, len(tokens) // 256)) if len(r)]
    for _ in range(epochs):
        for r in rng.permutation(len(runs)):
            learner.see(tokens[runs[r]], targets[runs[r]], first[runs[r]])
    return learner.model
