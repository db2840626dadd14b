"""Groups words with their likely misspellings by a trie of letter counts.

One inserted, deleted or replaced letter changes the letter counts of a word by
at most one surplus and one deficit. Words therefore stand in a trie whose levels
are the counts of successive letter groups. A depth-first search carries many
words down at once, each with a budget of one surplus and one deficit; the words
in the leaves it reaches are compared letter by letter.

The first levels of the trie deal the words to tasks. Branches with many words
are cut into blocks, and the words to look up stream past one block at a time,
so a task's memory does not grow with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.session import materialize

#: Letters counted together, one group a level; every other character belongs to one of the last four groups.
GROUPS = ("e", "n", "t", "a", "i", "o", "h", "r", "s", "u", "l", "c", "d", "fg", "bmp", "wyz", "kjqvx")
OTHERS = 4
LEVELS = len(GROUPS) + OTHERS
_LEVEL = np.array([next((i for i, g in enumerate(GROUPS) if chr(c) in g), len(GROUPS) + c % OTHERS) for c in range(1 << 16)])
#: Levels that deal words to tasks, and the largest count these tell apart.
DEALT, TOP = 4, 63
#: Words that a task holds as one trie, words of a branch that is a leaf, and pairs compared at once.
BLOCK, LEAF, CHECKED = 50_000, 48, 1 << 20

#: A row is in the trie of its branch, is looked up there, or is looked up from another branch.
HELD, OWN, GUEST = 0, 1, 2


def letter_counts(words: list[str]) -> np.ndarray:
    """Count of each letter group in each word; counts of more than 30,000 are that."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) & 0xFFFF
    of = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(of * LEVELS + _LEVEL[codes], minlength=len(words) * LEVELS)
    return np.minimum(counts, 30_000).astype(np.int16).reshape(len(words), LEVELS)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _ends(words: list[str], letters: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last few letters of each word, as numbers."""
    def coded(parts: list[str]) -> np.ndarray:
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        return codes.reshape(len(parts), letters) @ (np.uint64(1 << 21) ** np.arange(letters, dtype=np.uint64))

    return coded([w[:letters] for w in words]), coded([w[len(w) - letters:] for w in words])


class Trie:
    """Words in the order of their letter counts: every branch is a range of them.

    All words, held or looked up, have at least ``least`` letters.
    """

    def __init__(self, words: list[str], sizes: list[int], least: int) -> None:
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.counts = counts[order]
        self.words, self.sizes = [words[i] for i in order], [sizes[i] for i in order]
        self.letters = min(3, least // 2)  # one edit leaves so many letters at one end of a word
        self.heads, self.tails = _ends(self.words, self.letters)

    def near(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Pairs of a looked-up word and a held word, by number, that are one edit apart."""
        counts, (heads, tails) = letter_counts(words), _ends(words, self.letters)
        reached, pairs = [], 0
        stack = [(0, len(self.words), 0, np.arange(len(words)), np.zeros(len(words), bool), np.zeros(len(words), bool))]
        while stack:
            lo, hi, level, at, surplus, deficit = stack.pop()
            if hi - lo <= LEAF or level == LEVELS:
                step = max(1, CHECKED // (hi - lo))
                for i in range(0, len(at), step):
                    reached.append((lo, hi - lo, at[i : i + step]))
                    pairs += (hi - lo) * len(reached[-1][2])
                    if pairs >= CHECKED:
                        yield from self._verified(reached, words, counts, heads, tails)
                        reached, pairs = [], 0
                continue
            column = self.counts[lo:hi, level]
            starts = (column[1:] != column[:-1]).nonzero()[0] + 1
            mine, starts = counts[at, level], [0, *starts.tolist(), hi - lo]
            for start, end in zip(starts, starts[1:]):
                apart = column[start] - mine
                more, less = apart == 1, apart == -1
                fit = ((apart == 0) | (more & ~surplus) | (less & ~deficit)).nonzero()[0]
                if len(fit):
                    stack.append((lo + start, lo + end, level + 1, at[fit], (surplus | more)[fit], (deficit | less)[fit]))
        yield from self._verified(reached, words, counts, heads, tails)

    def _verified(
        self, reached: list[tuple[int, int, np.ndarray]], words: list[str], counts: np.ndarray, heads: np.ndarray, tails: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """The pairs in the reached leaves, each a first word, a number of words and who looks, that are one edit apart."""
        if not reached:
            return
        who = np.concatenate([at for _, _, at in reached])
        first, n = (np.repeat([x[k] for x in reached], [len(x[2]) for x in reached]) for k in (0, 1))
        i, j = np.repeat(who, n), np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        alike = ((heads[i] == self.heads[j]) | (tails[i] == self.tails[j])).nonzero()[0]
        i, j = i[alike], j[alike]
        apart = counts[i] - self.counts[j]
        fits = (np.maximum(apart, 0).sum(1) <= 1) & (np.minimum(apart, 0).sum(1) >= -1)
        for a, b in zip(i[fits].tolist(), j[fits].tolist(), strict=True):
            if one_edit_apart(words[a], self.words[b]):
                yield a, b


def _branches(counts: np.ndarray) -> list[np.ndarray]:
    """Numbers of each word's own branch and of those branches after it that can hold a word near it."""
    top = np.minimum(counts[:, :DEALT].astype(np.int64), TOP)
    place = (TOP + 1) ** np.arange(DEALT)[::-1]
    own, out = top @ place, []
    for i in range(DEALT):
        up = top[:, i] < TOP
        out.append(np.where(up, own + place[i], -1))
        out += [np.where(up & (top[:, j] > 0), own + place[i] - place[j], -1) for j in range(i + 1, DEALT)]
    return [own, *out]


def near_words(words: DataFrame, least: int) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of words that are one edit apart.

    ``words`` holds distinct words of at least ``least`` letters and their numbers of occurrences, ``word, n``.
    """

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for nth, branch in enumerate(_branches(letter_counts(b["word"].tolist()))):
                for role in (GUEST,) if nth else (HELD, OWN):
                    yield b.assign(branch=branch, role=role)[branch >= 0]

    rows = words.mapInPandas(dealt, "word string, n long, branch long, role int")
    blocks = materialize(
        rows.filter(F.col("role") == HELD).groupBy("branch").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")),
        "trie-branches")
    mine = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    rows = rows.join(blocks, "branch").withColumn("block", F.explode(
        F.when(F.col("role") == HELD, F.array(mine)).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))).drop("blocks")

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, trie = None, [], None
        for b in batches:
            for key, some in b.groupby(["branch", "block", "role"], sort=True):
                if key[:2] != at:
                    at, held, trie = key[:2], [], None
                if key[2] == HELD:
                    held.append(some)
                    continue
                if trie is None:
                    whole = pd.concat(held)
                    trie, held = Trie(whole["word"].tolist(), whole["n"].tolist(), least), []
                looked, sizes = some["word"].tolist(), some["n"].tolist()
                pairs = list(trie.near(looked))
                out = [(looked[i], trie.words[j], trie.sizes[j]) for i, j in pairs]
                if key[2] == GUEST:
                    out += [(trie.words[j], looked[i], sizes[i]) for i, j in pairs]
                yield pd.DataFrame(out, columns=["word", "near", "near_n"])

    return rows.repartition("branch", "block").sortWithinPartitions("branch", "block", "role").mapInPandas(
        found, "word string, near string, near_n long")


def word_runs(text: Column, letters: str = r"A-Za-zÀ-ÿ", least: int = 7) -> Column:
    """The maximal runs of at least ``least`` letters of a text, A to Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"([{letters}]{{{least},}})"), F.lit(1))


def spelling_variants(occurrences: DataFrame, word: str = "word", least: int = 7, at_least: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the more frequent word that it most likely stands for.

    ``occurrences`` has one row per occurrence of a word. Words of at least
    ``least`` characters that occur ``at_least`` times are compared. A word's
    ``form`` is the most frequent word one edit apart (ties: the first in
    code-point order) if that is ``ratio`` times as frequent; ``root`` follows
    forms to the last. Returns ``word, form, root, n, n_near, form_n``. Null
    words are left out; an empty table gives no rows.
    """
    words = materialize(
        occurrences.select(F.col(word).alias("word")).filter(F.char_length("word") >= least)
        .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= at_least), "words")
    best = near_words(words, least).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= ratio * F.col("n")
    joined = materialize(words.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")), "word-forms")
    return joined.join(_roots(joined, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(words: DataFrame, ratio: int) -> DataFrame:
    """``word, root`` of every word with a form. Each round doubles the forms followed; counts that grow by ``ratio`` bound them."""
    steps = words.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(64 / math.log2(ratio)))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        steps = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "word-roots")
    return steps
