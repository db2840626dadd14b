"""barlab: fixed-rule trading strategy backtests as Spark DataFrame jobs.

The library turns raw price data (vendor candle CSV lines, versioned minute bars)
into clean bar series, runs fixed-rule strategies over them (enter at a time of
day, exit at the first bar that reaches the take-profit or stop-loss price) and
reduces the resulting trade journals to statistics.

Layout:

* ``barlab.functions`` - column expressions (time zones, barrier prices, results).
* ``barlab.sources``   - readers, validators and stores for candle files and bars.
* ``barlab.operators`` - DataFrame -> DataFrame building blocks (current bars,
  first-touch search, numbering, running totals, resampling, quality reports).
* ``barlab.plans``     - complete backtests, strategy sweeps and reports.
* ``barlab.streaming`` - Structured Streaming versions of the stateful jobs.
* ``barlab.jobs``      - ready-to-run jobs of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
