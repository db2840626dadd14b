"""Token counts of sections, from one encoding of the whole document.

Encoding sections apart would split tokens that run over their borders. Here
the whole text is encoded once, each token's span is joined with the sections'
spans, and a token that crosses a border belongs to the section that holds its
first character (``first``) or most of its bytes, the earlier one in a tie
(``most``). So the counts of the sections add up to that of the document.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoding(path: str, most: int | None = None) -> tiktoken.Encoding:
    """The byte-level BPE of a file of ranks, or of its first ``most`` ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    ranks = {a: b for a, b in ranks.items() if most is None or b < most}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def section_counts(lengths: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, for the tokens' byte lengths and the sections' first bytes (rising, from 0)."""
    begin = np.cumsum(lengths) - lengths
    owner = np.searchsorted(starts, begin, side="right") - 1
    if rule == "most":
        ends = np.append(starts[1:], np.iinfo(np.int64).max)
        for i in np.flatnonzero(begin + lengths > ends[owner]):
            last = np.searchsorted(starts, begin[i] + lengths[i] - 1, side="right")
            held = np.minimum(ends[owner[i] : last], begin[i] + lengths[i]) - np.maximum(starts[owner[i] : last], begin[i])
            owner[i] += int(np.argmax(held))
    return np.bincount(owner, minlength=len(starts))


def count_tokens(docs: DataFrame, ranks: str, text: str = "text", sections: str = "sections", into: str = "tokens", rule: str = "first") -> DataFrame:
    """Adds ``into``: the tokens of each section, in an array as long as ``sections``.

    ``sections`` holds the texts that, one after the other, make up ``text``. An
    empty section has no tokens; a null text has none in any section.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule: {rule}")
    loaded: list = []

    @F.pandas_udf("array<long>")
    def count(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        if not loaded:
            encoding = byte_encoding(ranks)
            loaded.extend([encoding, np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])])
        encoding, length, out = *loaded, []
        for t, size in zip(texts, sizes, strict=True):
            ends = np.cumsum(np.asarray(size if size is not None else [], dtype=np.int64))
            some = np.flatnonzero(np.diff(ends, prepend=0) > 0)
            counts = np.zeros(len(ends), dtype=np.int64)
            if t and len(some):
                ids = np.array(encoding.encode_ordinary(t), dtype=np.int64)
                counts[some] = section_counts(length[ids], np.concatenate(([0], ends))[some], rule)
            out.append(counts)
        return pd.Series(out)

    return docs.withColumn(into, count(F.col(text), F.transform(sections, lambda s: F.octet_length(s))))
