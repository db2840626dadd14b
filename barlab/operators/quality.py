"""Bar quality reports: ranges, gaps, anomalies, repeated hours, revisions, lateness, coverage.

Neighbouring bars are paired with equi-joins on ``seq`` and ``seq + 1`` rather
than ``lag``/``lead`` windows, so no series is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.functions.prices import BAR_PRICE
from barlab.functions.timecols import MICROS_PER_SECOND, new_york_wall_clock, seconds_between
from barlab.operators.current import SERIES, current_bars
from barlab.operators.running import running_max

PRICE_COLUMNS = ("open", "high", "low", "close")
# Repeated-hour search works in chunks of this many seq values.
SEQ_CHUNK = 1 << 16


def _seq_chunk():
    seq = F.col("seq")
    return (seq - F.pmod(seq, F.lit(SEQ_CHUNK))) / F.lit(SEQ_CHUNK)


def bar_range(current: DataFrame) -> DataFrame:
    """Range of every current bar in pips: ``|high - low|``."""
    return current.select(*SERIES, "seq", "bar_time", F.abs(F.col("high") - F.col("low")).cast(BAR_PRICE).alias("pips"))


def bar_gaps(current: DataFrame) -> DataFrame:
    """Pairs of bars with seq n and n + 1 whose times are not exactly 60 seconds apart."""
    before = current.select(*SERIES, F.col("seq").alias("seq_before"), F.col("bar_time").alias("time_before"))
    after = current.select(*SERIES, (F.col("seq") - 1).alias("seq_before"), F.col("bar_time").alias("time_after"))
    pairs = before.join(after, [*SERIES, "seq_before"], "inner")
    gap = seconds_between(F.col("time_before"), F.col("time_after"))
    return pairs.select(*SERIES, "seq_before", "time_before", "time_after", gap.alias("gap_seconds")).where(
        F.col("gap_seconds") != 60
    )


def bar_anomalies(current: DataFrame) -> DataFrame:
    """One row per bar and flag: high_below_body, low_above_body, high_below_low, spike.

    A spike's high exceeds the larger high of the bars with seq - 1 and
    seq + 1 by more than 1% of its open; the first and last bar of a series
    have no such pair and are never spikes.
    """
    o, h, lo, c = (F.col(x) for x in PRICE_COLUMNS)
    prev = current.select(*SERIES, (F.col("seq") + 1).alias("seq"), F.col("high").alias("prev_high"))
    nxt = current.select(*SERIES, (F.col("seq") - 1).alias("seq"), F.col("high").alias("next_high"))
    bars = current.join(prev, [*SERIES, "seq"], "left").join(nxt, [*SERIES, "seq"], "left")
    flags = F.array(
        F.when((h < o) | (c.isNotNull() & (h < c)), F.lit("high_below_body")),
        F.when((lo > o) | (c.isNotNull() & (lo > c)), F.lit("low_above_body")),
        F.when(h < lo, F.lit("high_below_low")),
        F.when(h > F.greatest(F.col("prev_high"), F.col("next_high")) + o * F.lit(0.01).cast("decimal(3,2)"), F.lit("spike")),
    )
    spike_ok = F.col("prev_high").isNotNull() & F.col("next_high").isNotNull()
    flagged = bars.select(*SERIES, "seq", "bar_time", spike_ok.alias("_both"), F.explode(F.array_compact(flags)).alias("flag"))
    return flagged.where((F.col("flag") != "spike") | F.col("_both")).drop("_both")


def repeated_hour_bars(current: DataFrame) -> DataFrame:
    """Bars whose time is at or before the time of some bar with smaller seq in the series.

    ``earlier_seq`` is the smallest smaller seq with exactly the same time,
    NULL when none is equal. The "some earlier bar is later" test is a running
    maximum of time over seq, computed per chunk of seq values.
    """
    bars = current.select(*SERIES, "seq", "bar_time")
    with_max = running_max(bars, list(SERIES), ["seq"], _seq_chunk(), "bar_time", "_prior_max", include_current=False)
    back = with_max.where(F.col("bar_time") <= F.col("_prior_max")).drop("_prior_max")
    firsts = bars.groupBy(*SERIES, "bar_time").agg(F.min("seq").alias("_first_seq"))
    out = back.join(firsts, [*SERIES, "bar_time"], "left")
    earlier = F.when(F.col("_first_seq") < F.col("seq"), F.col("_first_seq"))
    return out.select(*SERIES, "seq", "bar_time", earlier.alias("earlier_seq"))


def bar_revisions(minute_bars: DataFrame) -> DataFrame:
    """Bars with two or more distinct versions, with the first and final prices."""
    cols = ["feed", "symbol", "seq", "bar_time", *PRICE_COLUMNS, "ingested_at"]
    versions = minute_bars.select(*cols).distinct()
    v = F.struct("bar_time", *PRICE_COLUMNS, "ingested_at")
    agg = versions.groupBy(*SERIES, "seq").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(v, F.col("ingested_at")).alias("_first"),
        F.max_by(v, F.col("ingested_at")).alias("_final"),
    )
    return agg.where(F.col("versions") >= 2).select(
        *SERIES,
        "seq",
        F.col("_final.bar_time").alias("bar_time"),
        "versions",
        *[F.col(f"_first.{p}").alias(f"first_{p}") for p in PRICE_COLUMNS],
        *[F.col(f"_final.{p}").alias(f"final_{p}") for p in PRICE_COLUMNS],
        F.col("_first.ingested_at").alias("first_ingested"),
        F.col("_final.ingested_at").alias("final_ingested"),
    )


def late_bars(minute_bars: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per feed and bar date: rows, late rows and the largest delay in whole seconds.

    The delay of a version is its arrival restated as New York wall clock
    minus the end of the bar (bar_time + 60 s).
    """
    bar_end = F.timestamp_add("SECOND", F.lit(60), F.col("bar_time"))
    delay_us = F.timestamp_diff("MICROSECOND", bar_end, new_york_wall_clock(F.col("ingested_at")))
    rows = minute_bars.select("feed", F.to_date("bar_time").alias("bar_date"), delay_us.alias("_d"))
    agg = rows.groupBy("feed", "bar_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_d") > F.lit(late_after_s * MICROS_PER_SECOND)).alias("late_rows"),
        F.max("_d").alias("_max"),
    )
    max_s = F.floor(F.col("_max") / F.lit(MICROS_PER_SECOND)).cast("bigint")
    return agg.select("feed", "bar_date", "rows", "late_rows", max_s.alias("max_delay_s"))


def series_coverage(minute_bars: DataFrame) -> DataFrame:
    """Per series: span, bars, trading days, rows, exact repeats, revised bars, NULL closes, max seq."""
    cols = ["feed", "symbol", "seq", "bar_time", *PRICE_COLUMNS, "ingested_at"]
    mb = minute_bars.select(*cols)
    totals = mb.groupBy(*SERIES).agg(
        F.min("bar_time").alias("first_time"),
        F.max("bar_time").alias("last_time"),
        F.count(F.lit(1)).alias("rows"),
        F.max("seq").alias("max_seq"),
    )
    per_seq = mb.distinct().groupBy(*SERIES, "seq").agg(F.count(F.lit(1)).alias("_versions"))
    seqs = per_seq.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum("_versions").alias("_distinct_rows"),
        F.count_if(F.col("_versions") >= 2).alias("revised"),
    )
    days = mb.select(*SERIES, F.to_date("bar_time").alias("_d")).distinct().groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days")
    )
    nulls = current_bars(minute_bars).groupBy(*SERIES).agg(F.count_if(F.col("close").isNull()).alias("null_close"))
    out = totals.join(seqs, list(SERIES)).join(days, list(SERIES)).join(nulls, list(SERIES))
    return out.select(
        *SERIES,
        "first_time",
        "last_time",
        "bars",
        "days",
        "rows",
        (F.col("rows") - F.col("_distinct_rows")).alias("repeats"),
        "revised",
        "null_close",
        "max_seq",
    )


def column_profile(df: DataFrame, table_name: str, columns: tuple[str, ...] = PRICE_COLUMNS) -> DataFrame:
    """One row per decimal column: declared precision and scale, integer digits used, extremes, NULLs.

    Declared types come from the schema; the rest from one aggregate over all rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in columns:
        aggs += [
            F.max(F.abs(F.col(c))).alias(f"{c}__abs"),
            F.max(c).alias(f"{c}__max"),
            F.min(c).alias(f"{c}__min"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for c in columns:
        t = types[c]
        m = F.col(f"{c}__abs")
        digits = F.when(m.isNull(), F.lit(None)).when(m < 1, F.lit(0)).otherwise(F.length(F.floor(m).cast("string")))
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(t.precision).alias("precision"),
                F.lit(t.scale).alias("scale"),
                digits.cast("int").alias("max_int_digits"),
                F.col(f"{c}__max").alias("max_value"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def cross_feed_divergence(current: DataFrame) -> DataFrame:
    """Bars of one symbol and time from two feeds (feed_a < feed_b) whose open, high or low differ."""
    a = current.select(
        "symbol", "bar_time", F.col("feed").alias("feed_a"), F.col("seq").alias("seq_a"),
        F.col("open").alias("o_a"), F.col("high").alias("h_a"), F.col("low").alias("l_a"),
    )
    b = current.select(
        "symbol", "bar_time", F.col("feed").alias("feed_b"), F.col("seq").alias("seq_b"),
        F.col("open").alias("o_b"), F.col("high").alias("h_b"), F.col("low").alias("l_b"),
    )
    pairs = a.join(b, ["symbol", "bar_time"], "inner").where(F.col("feed_a") < F.col("feed_b"))
    diff = F.greatest(
        F.abs(F.col("o_a") - F.col("o_b")), F.abs(F.col("h_a") - F.col("h_b")), F.abs(F.col("l_a") - F.col("l_b"))
    )
    return pairs.select(
        "symbol", "bar_time", "feed_a", "seq_a", "feed_b", "seq_b", diff.cast(BAR_PRICE).alias("max_diff")
    ).where(F.col("max_diff") > 0)
