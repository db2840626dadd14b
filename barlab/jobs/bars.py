"""Bar store and bar quality jobs over ``minute_bars``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.operators import quality, resample
from barlab.operators.current import current_bars
from barlab.session import materialize, table_path
from barlab.sources import bar_store
from barlab.sources.tables import read_table


def _minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "minute_bars")


def _current(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """Current bars; ``reused`` materializes them once for plans that read them in several branches."""
    current = current_bars(_minute_bars(spark, tables_dir))
    return materialize(current) if reused else current


def store_path(spark: SparkSession, tables_dir: str) -> str:
    """Location of the bar store fed from ``tables_dir``; one store per source folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return table_path(spark, f"bar_store-{digest}")


def bar_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivered bar version into the bar store and return its current rows."""
    store = bar_store.merge_into_store(spark, _minute_bars(spark, tables_dir), store_path(spark, tables_dir))
    return store.select(*bar_store.STORE_COLUMNS)


def bars_between(
    spark: SparkSession,
    tables_dir: str,
    symbol: str = "GLX/USD",
    from_time: str = "2022-01-01 00:00:00",
    to_time: str = "2023-12-31 23:59:59",
) -> DataFrame:
    """Current bars of one symbol (all feeds) within an inclusive New York time range.

    All versions of a bar share its time, so both filters reach the scan of the
    delivered versions and only the rows asked for are reduced.
    """
    versions = _minute_bars(spark, tables_dir).withColumn("year", F.year("bar_time"))
    return current_bars(bar_store.bars_between(versions, symbol, from_time, to_time, ["ingested_at"])).select(
        "feed", "symbol", "seq", "bar_time", "open", "high", "low", "close")


def bar_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price range of every current bar in pips."""
    return quality.bar_range(_current(spark, tables_dir))


def bar_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive bars (seq n, n + 1) not exactly one minute apart."""
    return quality.bar_gaps(_current(spark, tables_dir, reused=True))


def bar_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with impossible or suspicious prices."""
    return quality.bar_anomalies(_current(spark, tables_dir, reused=True))


def repeated_hour_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose New York time repeats or runs backwards within their series."""
    return quality.repeated_hour_bars(_current(spark, tables_dir, reused=True))


def bar_revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars with a revised version, with first and final prices."""
    return quality.bar_revisions(_minute_bars(spark, tables_dir))


def late_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of bar versions per feed and bar date."""
    return quality.late_bars(_minute_bars(spark, tables_dir))


def bar_series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, counts, repeats and revisions per series."""
    return quality.series_coverage(_minute_bars(spark, tables_dir))


def bar_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared and used precision of the stored price columns."""
    return quality.column_profile(_minute_bars(spark, tables_dir), "minute_bars")


def cross_feed_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes where two feeds of a symbol disagree on open, high or low."""
    return quality.cross_feed_divergence(_current(spark, tables_dir, reused=True))


def hourly_bars_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars per series on New York wall-clock hours."""
    return resample.hourly_bars(_current(spark, tables_dir))


def daily_bars_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars per series on New York calendar dates."""
    return resample.daily_bars(_current(spark, tables_dir))


def approx_bar_range_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of one-minute bar ranges per symbol.

    ``percentile_approx`` keeps a bounded sketch per symbol and merges sketches
    across tasks; accuracy 1000 bounds the rank error to about 0.1% of n.
    """
    ranges = quality.bar_range(_current(spark, tables_dir))
    q = F.percentile_approx("pips", [0.5, 0.9, 0.99], 1000)
    agg = ranges.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), q.alias("_q"))
    return agg.select(
        "symbol",
        "bars",
        F.col("_q")[0].cast("decimal(6,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(6,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(6,2)").alias("p99"),
    )


def approx_distinct_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct calendar dates with bars per symbol (HyperLogLog++, about 1% error)."""
    mb = _minute_bars(spark, tables_dir)
    return mb.groupBy("symbol").agg(
        F.approx_count_distinct(F.to_date("bar_time"), 0.01).cast("bigint").alias("days")
    )


# Expected-result SQL (DuckDB, tables as views).
_CURRENT_BARS_CTE = """
cur AS (
  SELECT feed, symbol, seq, bar_time, open, high, low, close, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, symbol, seq ORDER BY ingested_at DESC) AS rn
    FROM minute_bars) WHERE rn = 1)"""

BAR_RANGE_SQL = "WITH " + _CURRENT_BARS_CTE + """
SELECT feed, symbol, seq, bar_time, CAST(abs(high - low) AS DECIMAL(6,2)) AS pips FROM cur"""

BAR_GAP_REPORT_SQL = "WITH " + _CURRENT_BARS_CTE + """
SELECT a.feed, a.symbol, a.seq AS seq_before, a.bar_time AS time_before, b.bar_time AS time_after,
       CAST(date_diff('second', a.bar_time, b.bar_time) AS BIGINT) AS gap_seconds
FROM cur a JOIN cur b ON a.feed = b.feed AND a.symbol = b.symbol AND b.seq = a.seq + 1
WHERE date_diff('second', a.bar_time, b.bar_time) <> 60"""

HOURLY_BARS_RESAMPLE_SQL = "WITH " + _CURRENT_BARS_CTE + """
SELECT feed, symbol, date_trunc('hour', bar_time) AS hour_time,
       CAST(date_diff('hour', TIMESTAMP '1970-01-01 00:00:00', date_trunc('hour', bar_time)) AS BIGINT) AS seq,
       arg_min_null(open, seq) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, seq) AS close,
       CAST(count(*) AS BIGINT) AS bars
FROM cur GROUP BY feed, symbol, date_trunc('hour', bar_time)"""

DAILY_BARS_RESAMPLE_SQL = "WITH " + _CURRENT_BARS_CTE + """
SELECT feed, symbol, CAST(bar_time AS DATE) AS bar_date, arg_min_null(open, seq) AS open, max(high) AS high,
       min(low) AS low, arg_max_null(close, seq) AS close, CAST(count(*) AS BIGINT) AS bars,
       CAST(max(high) - min(low) AS DECIMAL(6,2)) AS pips
FROM cur GROUP BY feed, symbol, CAST(bar_time AS DATE)"""

REPEATED_HOUR_BARS_SQL = "WITH " + _CURRENT_BARS_CTE + """
SELECT b.feed, b.symbol, b.seq, b.bar_time,
       (SELECT min(e.seq) FROM cur e WHERE e.feed = b.feed AND e.symbol = b.symbol AND e.seq < b.seq
          AND e.bar_time = b.bar_time) AS earlier_seq
FROM cur b
WHERE EXISTS (SELECT 1 FROM cur e WHERE e.feed = b.feed AND e.symbol = b.symbol AND e.seq < b.seq
                AND e.bar_time >= b.bar_time)"""

CROSS_FEED_DIVERGENCE_SQL = "WITH " + _CURRENT_BARS_CTE + """
SELECT a.symbol, a.bar_time, a.feed AS feed_a, a.seq AS seq_a, b.feed AS feed_b, b.seq AS seq_b,
       CAST(greatest(abs(a.open - b.open), abs(a.high - b.high), abs(a.low - b.low)) AS DECIMAL(6,2)) AS max_diff
FROM cur a JOIN cur b ON a.symbol = b.symbol AND a.bar_time = b.bar_time AND a.feed < b.feed
WHERE greatest(abs(a.open - b.open), abs(a.high - b.high), abs(a.low - b.low)) > 0"""

BAR_REVISION_LOG_SQL = """
WITH v AS (SELECT DISTINCT feed, symbol, seq, bar_time, open, high, low, close, ingested_at FROM minute_bars),
g AS (SELECT feed, symbol, seq, count(*) AS versions, arg_min(v, ingested_at) AS f, arg_max(v, ingested_at) AS l
      FROM v GROUP BY feed, symbol, seq HAVING count(*) >= 2)
SELECT feed, symbol, seq, l.bar_time AS bar_time, CAST(versions AS BIGINT) AS versions,
       f.open AS first_open, f.high AS first_high, f.low AS first_low, f.close AS first_close,
       l.open AS final_open, l.high AS final_high, l.low AS final_low, l.close AS final_close,
       f.ingested_at AS first_ingested, l.ingested_at AS final_ingested
FROM g"""

BAR_ANOMALY_REPORT_SQL = "WITH " + _CURRENT_BARS_CTE + """,
n AS (SELECT c.*, p.high AS ph, x.high AS nh FROM cur c
      LEFT JOIN cur p ON p.feed = c.feed AND p.symbol = c.symbol AND p.seq = c.seq - 1
      LEFT JOIN cur x ON x.feed = c.feed AND x.symbol = c.symbol AND x.seq = c.seq + 1)
SELECT feed, symbol, seq, bar_time, 'high_below_body' AS flag FROM n WHERE high < open OR high < close
UNION ALL SELECT feed, symbol, seq, bar_time, 'low_above_body' FROM n WHERE low > open OR low > close
UNION ALL SELECT feed, symbol, seq, bar_time, 'high_below_low' FROM n WHERE high < low
UNION ALL SELECT feed, symbol, seq, bar_time, 'spike' FROM n
  WHERE ph IS NOT NULL AND nh IS NOT NULL AND high > greatest(ph, nh) + open * 0.01"""

BAR_SERIES_COVERAGE_SQL = "WITH " + _CURRENT_BARS_CTE + """,
t AS (SELECT feed, symbol, min(bar_time) AS first_time, max(bar_time) AS last_time, count(*) AS rows_,
             max(seq) AS max_seq, count(DISTINCT CAST(bar_time AS DATE)) AS days
      FROM minute_bars GROUP BY feed, symbol),
d AS (SELECT feed, symbol, seq, count(*) AS versions FROM (SELECT DISTINCT * FROM minute_bars) GROUP BY 1, 2, 3),
s AS (SELECT feed, symbol, count(*) AS bars, sum(versions) AS distinct_rows,
             count(*) FILTER (WHERE versions >= 2) AS revised FROM d GROUP BY 1, 2),
c AS (SELECT feed, symbol, count(*) FILTER (WHERE close IS NULL) AS null_close FROM cur GROUP BY 1, 2)
SELECT feed, symbol, first_time, last_time, CAST(bars AS BIGINT) AS bars, CAST(days AS BIGINT) AS days,
       CAST(rows_ AS BIGINT) AS rows, CAST(rows_ - distinct_rows AS BIGINT) AS repeats,
       CAST(revised AS BIGINT) AS revised, CAST(null_close AS BIGINT) AS null_close, max_seq
FROM t JOIN s USING (feed, symbol) JOIN c USING (feed, symbol)"""

LATE_BAR_REPORT_SQL = """
WITH d AS (SELECT feed, CAST(bar_time AS DATE) AS bar_date,
                  epoch_us(timezone('America/New_York', ingested_at)) - epoch_us(bar_time + INTERVAL 60 SECOND) AS us
           FROM minute_bars)
SELECT feed, bar_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE us > 3600000000) AS BIGINT) AS late_rows,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY feed, bar_date"""

BAR_STORE_MERGE_SQL = "WITH " + _CURRENT_BARS_CTE + """
SELECT feed, symbol, seq, bar_time, open, high, low, close, ingested_at FROM cur"""

BARS_BETWEEN_SQL = "WITH " + _CURRENT_BARS_CTE + """
SELECT feed, symbol, seq, bar_time, open, high, low, close FROM cur
WHERE symbol = 'GLX/USD' AND bar_time BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59'"""

BAR_COLUMN_PROFILE_SQL = """
WITH v AS (SELECT 'open' AS column_name, open AS x FROM minute_bars UNION ALL SELECT 'high', high FROM minute_bars
           UNION ALL SELECT 'low', low FROM minute_bars UNION ALL SELECT 'close', close FROM minute_bars),
a AS (SELECT column_name, max(abs(x)) AS m, max(x) AS max_value, min(x) AS min_value,
             CAST(count(*) FILTER (WHERE x IS NULL) AS BIGINT) AS nulls FROM v GROUP BY column_name)
SELECT 'minute_bars' AS table_name, a.column_name, CAST(i.numeric_precision AS INT) AS precision,
       CAST(i.numeric_scale AS INT) AS scale,
       CAST(CASE WHEN m IS NULL THEN NULL WHEN m < 1 THEN 0 ELSE length(CAST(CAST(floor(m) AS BIGINT) AS VARCHAR)) END AS INT)
         AS max_int_digits,
       max_value, min_value, nulls
FROM a JOIN information_schema.columns i ON i.table_name = 'minute_bars' AND i.column_name = a.column_name"""
