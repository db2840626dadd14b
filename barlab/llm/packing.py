"""Mixture-controlled packing of documents into training sequences.

Each source is a queue of tokens. Deficit round-robin serves the queues: every
round credits each queue with its share of one window, and the fraction of a
token that it could not send stays as its deficit for the next round. All
queues run dry together, so every window holds the corpus proportions. The
credit of queue s after w rounds is ``floor(w * quantum)``, so any task can work
out where its tokens go without replaying earlier rounds: deficits carry across
windows and partitions by arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlab.llm.tokens import in_runs, word_ids
from barlab.session import materialize

TOKENS = "key long, source string, part int, start_in_part long, n long, ids binary"
PIECES = "array<struct<start: long, length: long, sequence_id: long, offset: long>>"


def _tokenized(docs: DataFrame, key: str, text: str, source: str, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of every document, with the tokens of its source before it in the same task's output."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, sent, part = word_ids(tokenizer), {}, TaskContext.get().partitionId()
        for batch in (some for b in batches for some in in_runs(b, b.column(1))):
            ids = ids_of(batch.column(1))
            ends = ids.offsets.to_numpy()[1:]
            values = np.insert(ids.values.to_numpy(), ends, np.uint32(end_id))
            borders = np.append(0, ends + np.arange(1, len(ends) + 1))
            starts, sizes = [], np.diff(borders)
            for s, n in zip(batch.column(2).to_pylist(), sizes.tolist(), strict=True):
                starts.append(sent.get(s, 0))
                sent[s] = starts[-1] + n
            packed = pa.BinaryArray.from_buffers(
                pa.binary(), len(ids), [None, pa.py_buffer((4 * borders).astype(np.int32)), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(np.full(len(ids), part, dtype=np.int32)),
                pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), packed,
            ], names=["key", "source", "part", "start_in_part", "n", "ids"])

    return docs.select(F.col(key).cast("long"), text, F.col(source).cast("string")).mapInArrow(encode, TOKENS)


class Schedule:
    """Where each token of each queue goes: closed form of the deficit round-robin."""

    def __init__(self, totals: list[int], window: int) -> None:
        self.window, self.totals = window, np.array(totals, dtype=np.int64)
        total = int(self.totals.sum())
        self.rounds = max(1, -(-total // window))
        self.quanta = self.totals * (window / max(total, 1))
        self.full = total // window
        rest, at, starts = total % window, self.full * window, []
        while rest:  # the tail: windows of falling powers of two, which need no padding
            starts.append(at)
            at += 1 << (rest.bit_length() - 1)
            rest -= 1 << (rest.bit_length() - 1)
        self.tail = np.array(starts or [at], dtype=np.int64)

    def sent(self, queue: np.ndarray | slice, rounds: np.ndarray) -> np.ndarray:
        """Tokens that ``queue`` has sent after so many rounds."""
        credit = np.floor(rounds * self.quanta[queue]).astype(np.int64)
        return np.where(rounds >= self.rounds, self.totals[queue], np.minimum(credit, self.totals[queue]))

    def round_of(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The round that sends a token of a queue."""
        w = np.minimum((token / np.maximum(self.quanta[queue], 1e-300)).astype(np.int64), self.rounds - 1)
        while (late := self.sent(queue, w) > token).any():
            w = w - late
        while (early := self.sent(queue, w + 1) <= token).any():
            w = w + early
        return w

    def place(self, queue: np.ndarray, token: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Position of a token, which round ``w`` sends, in the sequence of all tokens."""
        out = token - self.sent(queue, w)
        for s in range(len(self.totals)):
            out += self.sent(slice(s, s + 1), w + (queue > s))
        return out

    def sequence(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequence id, its first position and the next one's, for positions of the sequence of all tokens."""
        i = np.maximum(np.searchsorted(self.tail, at, side="right") - 1, 0)
        tail = at >= self.full * self.window
        ends = np.append(self.tail[1:], np.iinfo(np.int64).max)
        whole = at // self.window
        return (np.where(tail, self.full + i, whole), np.where(tail, self.tail[i], whole * self.window),
                np.where(tail, ends[i], (whole + 1) * self.window))


def cut(schedule: Schedule, queue: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of documents that hold ``n`` tokens from ``first`` on in their queues.

    Returns for each piece its document's index, start in it, length, sequence and offset.
    """
    r0, r1 = schedule.round_of(queue, first), schedule.round_of(queue, first + n - 1)
    doc = np.repeat(np.arange(len(n)), r1 - r0 + 1)
    w = np.arange(len(doc)) - np.repeat(np.cumsum(r1 - r0 + 1) - (r1 - r0 + 1), r1 - r0 + 1) + r0[doc]
    lo = np.maximum(first[doc], schedule.sent(queue[doc], w))
    hi = np.minimum((first + n)[doc], schedule.sent(queue[doc], w + 1))
    some = hi > lo
    doc, w, lo, hi = doc[some], w[some], lo[some], hi[some]
    at, out = schedule.place(queue[doc], lo, w), []
    while len(doc):  # a piece may run over the end of a sequence
        sequence, begin, end = schedule.sequence(at)
        length = np.minimum(hi - lo, end - at)
        out.append((doc, lo - first[doc], length, sequence, at - begin))
        more = lo + length < hi
        doc, lo, hi, at = doc[more], (lo + length)[more], hi[more], (at + length)[more]
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def pack(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", source: str = "source",
    window: int = 2048, end_id: int = 1,
) -> DataFrame:
    """Cuts all documents into pieces of sequences of at most ``window`` tokens.

    Returns ``key, source, start, length, doc_tokens, sequence_id, offset, ids``
    (little-endian unsigned 32-bit ids) per piece. Every token of every document,
    each followed by ``end_id``, lies in exactly one piece. All sequences are full
    but the last few, whose lengths are falling powers of two. A null text is
    empty, a null source is a queue of its own, repeated rows are packed each,
    and an empty table gives no pieces. One row per source reaches the driver.
    """
    tokens = materialize(_tokenized(docs, key, text, source, tokenizer, end_id), "tokens")
    parts = tokens.groupBy("part", "source").agg(F.sum("n").alias("in_part"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(parts.select(
        F.col("part").alias("_part"), F.col("source").alias("_source"), "in_part",
        F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("base")), "token-bases")
    totals = {r[0]: r[1] for r in bases.groupBy("_source").agg(F.sum("in_part")).collect()}
    queues = sorted(totals, key=lambda s: (s is None, s or ""))
    schedule = Schedule([totals[s] for s in queues], window)

    number = {s: i for i, s in enumerate(queues)}

    @F.arrow_udf(PIECES)
    def pieces(sources: pa.Array, first: pa.Array, n: pa.Array) -> pa.Array:
        doc, *found = cut(schedule, np.array([number[s] for s in sources.to_pylist()]), first.to_numpy(), n.to_numpy())
        order = np.argsort(doc, kind="stable")
        borders = np.searchsorted(doc[order], np.arange(len(n) + 1)).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(x[order]) for x in found], ["start", "length", "sequence_id", "offset"])
        return pa.ListArray.from_arrays(pa.array(borders), rows)

    placed = tokens.join(bases, (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
    # The ids themselves do not pass through Python again: each piece is cut out of its document's where they are.
    return placed.select(
        "key", "source", "n", "ids", F.explode(pieces("source", F.col("start_in_part") + F.col("base"), "n")).alias("piece")
    ).select(
        F.col("key").alias(key), "source", "piece.start", "piece.length", F.col("n").alias("doc_tokens"), "piece.sequence_id", "piece.offset",
        F.substring("ids", (4 * F.col("piece.start") + 1).cast("int"), (4 * F.col("piece.length")).cast("int")).alias("ids"))
