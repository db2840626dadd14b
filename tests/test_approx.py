"""Approximate quantiles and distinct counts stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from barlab.jobs import bars, records
from barlab.operators import quality
from barlab.operators.current import current_bars
from barlab.sources.tables import read_table
from tests.conftest import data_dir


def _rank_ok(values, q, v, n):
    """Some rank of value v among the sorted values lies within 0.01 * n of q * n."""
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_bar_range_quantiles(spark):
    tables = data_dir("sf0.01")
    got = {r.symbol: r for r in bars.approx_bar_range_quantiles(spark, tables).collect()}
    ranges = quality.bar_range(current_bars(read_table(spark, tables, "minute_bars")))
    exact = ranges.groupBy("symbol").agg(F.sort_array(F.collect_list("pips")).alias("v")).collect()
    for row in exact:
        values, n = row.v, len(row.v)
        g = got[row.symbol]
        assert g.bars == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert _rank_ok(values, q, v, n), (row.symbol, q, v)


def test_duration_quantiles(spark):
    tables = data_dir("odd")
    got = {r.symbol: r for r in records.approx_duration_quantiles(spark, tables).collect()}
    trades = read_table(spark, tables, "trade_records").distinct().where("utility_pips IS NOT NULL")
    d = F.timestamp_diff("SECOND", F.col("entry_time"), F.col("exit_time"))
    # A closed trade may lack an exit time (odd rows): it counts as closed but has no duration.
    exact = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(d)).alias("v")).collect()
    for row in exact:
        g = got[row.symbol]
        assert g.closed == row.n
        for q, v in ((0.5, g.p50_s), (0.9, g.p90_s), (0.99, g.p99_s)):
            assert _rank_ok(row.v, q, v, len(row.v)), (row.symbol, q, v)


def test_distinct_trading_days(spark):
    tables = data_dir("odd")
    got = {r.symbol: r.days for r in bars.approx_distinct_trading_days(spark, tables).collect()}
    mb = read_table(spark, tables, "minute_bars")
    exact = mb.groupBy("symbol").agg(F.count_distinct(F.to_date("bar_time")).alias("d")).collect()
    for row in exact:
        assert abs(got[row.symbol] - row.d) <= 0.05 * row.d
