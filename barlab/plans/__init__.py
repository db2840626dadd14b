"""Complete backtests, strategy sweeps and reports built from the operators."""
