"""First-touch search: for each probe, the first bar that reaches either barrier.

A probe is ``(series, entry_time, upper, lower)``. Its match is the bar of the
series with the lowest ``seq`` among those with ``time >= entry_time`` and
``high >= upper or low <= lower``. There is no horizon: a trade may stay open
for weeks, so a fixed look-ahead join would change results, and a plain
theta join compares every probe with every later bar of its series.

The search descends a tree of block summaries instead, using equi-joins only:

* level ``k`` cuts each series into blocks of ``fanout**k`` consecutive seq
  values and keeps ``min(time), max(time), max(high), min(low)`` per block;
  level 0 is the bars themselves;
* the descent starts at the top-level blocks of each series (a table of a
  few rows per series, joined on the series and a salt); at every level a candidate block is joined to its at
  most ``fanout`` children on ``(series, parent block)``;
* a child survives when it may hold a match (``max_time >= entry_time`` and
  its range reaches a barrier). A child whose bars all lie at or after the
  entry time (``min_time >= entry_time``) and that reaches a barrier surely
  holds one, so later children of the same parent are dropped.

The kept children are the blocks that straddle the entry time plus one sure
block per parent, so each probe carries a few blocks per level and reads a few
hundred bars in total, whatever the series length. The search stays exact
when wall-clock time is not monotonic in seq (the repeated autumn hour): a
straddling block is always searched, and only blocks after a sure match are
skipped.

Every join is keyed by ``(series, block)``, so a series holding a
third of all bars still spreads over many tasks; the summaries shrink by
``fanout`` per level, and adaptive execution broadcasts the small upper levels
once their measured size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barlab.session import materialize

DEFAULT_FANOUT = 64
# Levels above the bars; the top level's blocks span fanout**levels seq values
# (about 262k minutes, six months of a 24-hour market, with the defaults).
DEFAULT_LEVELS = 3
SEQ_BLOCK = "seq_block"
# Tasks over which the probes of one series can spread in the first step.
SALTS = 64
# Bars of one series that touches_nearby searches together (about eleven days of minute bars).
NEARBY = 1 << 14


def seq_block(seq: Column, width: int) -> Column:
    """Floor division of seq by ``width`` (also right for negative seq)."""
    return ((seq - F.pmod(seq, F.lit(width))) / F.lit(width)).cast("bigint")


def with_seq_block(bars: DataFrame, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Add ``seq_block`` = seq div ``fanout``, the level-1 block of each bar.

    Bars that are hash-partitioned by ``(series..., seq_block)`` let the
    search build its level-1 summaries and join candidates to bars without
    shuffling the bars again.
    """
    return bars.withColumn(SEQ_BLOCK, seq_block(F.col("seq"), fanout))


def block_summaries(
    bars: DataFrame,
    series: Sequence[str],
    levels: int,
    fanout: int = DEFAULT_FANOUT,
    time_col: str = "time",
) -> list[DataFrame]:
    """Summaries per level: ``series, block, parent, min_t, max_t, hi, lo, n``.

    Element 0 is the bars themselves (block = seq, parent = seq_block);
    element ``k`` holds blocks of ``fanout**k`` seq values, built from
    element ``k - 1``. Level 1 is written to the shared folder, so the bars
    are summarised once and not again for every level above.
    """
    series = list(series)
    if SEQ_BLOCK not in bars.columns:
        bars = with_seq_block(bars, fanout)
    base = bars.select(
        *series,
        F.col("seq").cast("bigint").alias("block"),
        F.col(time_col).alias("min_t"),
        F.col(time_col).alias("max_t"),
        F.col("high").alias("hi"),
        F.col("low").alias("lo"),
        F.lit(1).cast("bigint").alias("n"),
        F.col(SEQ_BLOCK).alias("parent"),
    )
    out = [base]
    for k in range(1, levels + 1):
        level = out[-1].groupBy(*series, F.col("parent").alias("block")).agg(
            F.min("min_t").alias("min_t"),
            F.max("max_t").alias("max_t"),
            F.max("hi").alias("hi"),
            F.min("lo").alias("lo"),
            F.sum("n").alias("n"),
        )
        level = level.withColumn("parent", seq_block(F.col("block"), fanout))
        out.append(materialize(level, "block-summaries") if k == 1 else level)
    return out


def first_touch(
    probes: DataFrame,
    bars: DataFrame,
    series: Sequence[str] = ("feed", "symbol"),
    entry_col: str = "entry_time",
    upper_col: str = "upper",
    lower_col: str = "lower",
    time_col: str = "time",
    fanout: int = DEFAULT_FANOUT,
    levels: int = DEFAULT_LEVELS,
    distinct: bool = True,
    carry: Sequence[str] = (),
    summaries: list[DataFrame] | None = None,
) -> DataFrame:
    """Match every distinct ``(series, entry, upper, lower)`` of ``probes`` to its first touching bar.

    Returns one row per distinct search with a match: the series and search
    columns, plus ``close_seq``, ``close_time``, ``close_high``, ``close_low``.
    Searches without a match are absent. Bars need ``seq``, ``time_col``,
    ``high`` and ``low``, and may carry ``seq_block`` (see ``with_seq_block``);
    seq must be unique within a series. Pass ``distinct=False`` when the
    searches are already unique, to save a shuffle; then ``carry`` may name
    further probe columns to pass through to the result, which saves joining
    the matches back to the probes. ``summaries`` may pass the bars' block
    summaries where the caller has them already.

    The search starts from the top-level blocks of each series (a small table,
    joined on the series) and descends ``levels`` levels; no pass over the
    data is needed to plan it.
    """
    series = list(series)
    if carry and distinct:
        raise ValueError("carried columns need distinct=False")
    search = [*series, entry_col, upper_col, lower_col, *carry]
    summaries = summaries or block_summaries(bars, series, levels, fanout, time_col)

    cand = probes.select(*search).where(
        F.col(entry_col).isNotNull() & (F.col(upper_col).isNotNull() | F.col(lower_col).isNotNull())
    )
    if distinct:
        cand = cand.distinct()

    entry, upper, lower = F.col(entry_col), F.col(upper_col), F.col(lower_col)

    def may_hold(block: Column | DataFrame) -> Column:
        return (block["max_t"] >= entry) & ((block["hi"] >= upper) | (block["lo"] <= lower))

    def until_first_sure(step: DataFrame) -> DataFrame:
        step = step.withColumn("_children", F.filter("_children", may_hold))
        sure = F.filter("_children", lambda b: b["min_t"] >= entry)
        step = step.withColumn("_first_sure", F.array_min(F.transform(sure, lambda b: b["child"])))
        kept = F.filter("_children", lambda b: F.col("_first_sure").isNull() | (b["child"] <= F.col("_first_sure")))
        return step.select(*search, F.explode(F.transform(kept, lambda b: b["child"])).alias("block"))

    # A parent's children come as one array, so that a candidate stays one row until its few kept children are known.
    children = F.collect_list(F.struct(F.col("block").alias("child"), "min_t", "max_t", "hi", "lo")).alias("_children")

    # The top blocks of a series are few: each is repeated per salt, so that the probes of one series spread over many tasks.
    top = summaries[levels].groupBy(*series).agg(children)
    top = top.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = cand.withColumn("_salt", F.pmod(F.hash(*search), F.lit(SALTS)))
    cand = until_first_sure(salted.join(top, [*series, "_salt"], "inner"))

    for level in range(levels - 1, 0, -1):
        below = summaries[level].groupBy(*series, F.col("parent").alias("_parent")).agg(children)
        cand = until_first_sure(cand.join(below.withColumnRenamed("_parent", "block"), [*series, "block"], "inner"))

    # Level 0 blocks are bars, which hold a match where they satisfy the touch predicate.
    bar = summaries[0].select(*series, F.col("parent").alias("block"), F.col("block").alias("child"), "min_t", "max_t", "hi", "lo")
    touched = cand.join(bar, [*series, "block"], "inner")
    touched = touched.where(may_hold(touched))
    # Within a block, one min_by per column keeps fixed-width buffers, so Spark aggregates by hash and sorts no touched bars.
    rest = {"close_time": "min_t", "close_high": "hi", "close_low": "lo"}
    firsts = touched.groupBy(*search, "block").agg(
        F.min("child").alias("close_seq"), *[F.min_by(c, "child").alias(name) for name, c in rest.items()]
    )
    found = firsts.groupBy(*search).agg(F.min_by(F.struct("close_seq", *rest), "close_seq").alias("_hit"))
    return found.select(*search, "_hit.*")


def _first_touches(entry: np.ndarray, upper: np.ndarray, lower: np.ndarray, time: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Per search, the place of the first bar at or after ``entry`` that reaches a barrier; ``len(time)`` for none."""
    n, highs, lows = len(time), [high], [low]  # extremes of the 2**k bars from each place on
    while 2 ** len(highs) <= n:
        half = 2 ** (len(highs) - 1)
        highs.append(np.maximum(highs[-1][:-half], highs[-1][half:]))
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    at = np.searchsorted(np.maximum.accumulate(time), entry)
    todo = np.arange(len(entry))
    while len(todo):
        place, up, down = at[todo], upper[todo], lower[todo]
        for k in range(len(highs) - 1, -1, -1):
            i = np.minimum(place, len(highs[k]) - 1)
            place = place + 2**k * ((place < len(highs[k])) & (highs[k][i] < up) & (lows[k][i] > down))
        at[todo] = place
        # After the clock turned back, a bar can lie before the entry again.
        todo = todo[(place < n) & (time[np.minimum(place, n - 1)] < entry[todo])]
        at[todo] += 1
    return at


def touches_nearby(trades: DataFrame, bars: DataFrame, series: Sequence[str] = ("feed", "symbol"), width: int = NEARBY) -> DataFrame:
    """``trades`` with the match of ``first_touch`` where it lies in the entry's own block of ``width`` seq values, else NULL.

    For searches as many as the bars: each block of bars is read once for all of
    its entries, and only searches that are still open need the descent. Trades
    need ``entry_seq``, ``entry_time``, ``upper`` and ``lower``. An entry whose time
    an earlier block reaches too, as in the repeated hour, is left open here.
    """
    series = list(series)
    keys = [*series, "_near"]
    bars = bars.select(*series, "seq", "time", "high", "low", seq_block(F.col("seq"), width).alias("_near")).dropna(subset=keys)
    before = Window.partitionBy(*series).orderBy("_near").rowsBetween(Window.unboundedPreceding, -1)
    latest = bars.groupBy(*keys).agg(F.max("time").alias("_t")).select(*keys, F.max("_t").over(before).alias("_earlier"))
    placed = trades.withColumn("_near", seq_block(F.col("entry_seq"), width)).join(latest, keys, "left")
    columns, names = trades.columns, {"close_seq": "seq", "close_time": "time", "close_high": "high", "close_low": "low"}
    schema = StructType([*trades.schema.fields, *[StructField(out, bars.schema[c].dataType) for out, c in names.items()]])

    def search(found: pa.Table, block: pa.Table) -> pa.Table:
        def numbers(column: pa.ChunkedArray, missing: float) -> np.ndarray:
            return pc.fill_null(pc.cast(column, pa.float64()), missing).to_numpy()

        def micros(column: pa.ChunkedArray) -> np.ndarray:
            return pc.fill_null(pc.cast(column, pa.int64()), np.iinfo(np.int64).min).to_numpy()

        block, entry = block.sort_by("seq"), micros(found["entry_time"])
        at = np.full(len(found), len(block))
        if len(block):
            at = _first_touches(entry, numbers(found["upper"], np.inf), numbers(found["lower"], -np.inf),
                                micros(block["time"]), numbers(block["high"], -np.inf), numbers(block["low"], np.inf))
        at = pa.array(at, mask=(at == len(block)) | (micros(found["_earlier"]) >= entry))
        out = found.select(columns)
        for name, column in names.items():
            out = out.append_column(name, block[column].take(at))
        return out

    # Entries are often picked from the same bars; keys of their own keep the two sides apart.
    blocks = bars.select(*[F.col(k).alias(f"_of_{k}") for k in keys], *[F.col(c).alias(c) for c in names.values()])
    return placed.groupBy(*keys).cogroup(blocks.groupBy(*[f"_of_{k}" for k in keys])).applyInArrow(search, schema)
