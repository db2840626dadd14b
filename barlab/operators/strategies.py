"""Validation of strategy argument sets before a sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlab.functions.prices import SIDES

ARGUMENTS = ["start_hour", "start_minute", "type_order", "take_profit", "stop_loss", "lot_size"]


def validate_strategies(strategies: DataFrame) -> DataFrame:
    """One row per strategy: ``strategy_id, valid, reason, duplicate_of``.

    ``reason`` is 'null_argument' when any argument is NULL, else 'bad_side'
    when the side is not exactly 'buy' or 'sell' (no case folding or
    trimming), else NULL. Out-of-range times and non-positive distances are
    not faults. ``duplicate_of`` is the smallest other id with identical
    arguments (NULLs compare equal), else NULL.
    """
    any_null = F.lit(False)
    for a in ARGUMENTS:
        any_null = any_null | F.col(a).isNull()
    reason = F.when(any_null, F.lit("null_argument")).when(~F.col("type_order").isin(*SIDES), F.lit("bad_side"))
    same_args = Window.partitionBy(*ARGUMENTS).orderBy("strategy_id")
    first_id = F.first("strategy_id").over(same_args.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    second_id = F.nth_value("strategy_id", 2).over(same_args.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    dup = F.when(F.col("strategy_id") != first_id, first_id).otherwise(second_id)
    return strategies.select(
        "strategy_id",
        reason.alias("reason"),
        dup.alias("duplicate_of"),
    ).select("strategy_id", F.col("reason").isNull().alias("valid"), "reason", "duplicate_of")


def valid_strategies(strategies: DataFrame) -> DataFrame:
    """Strategies whose arguments pass validation, all columns kept."""
    checked = validate_strategies(strategies).where(F.col("valid")).select("strategy_id")
    return strategies.join(checked, "strategy_id", "left_semi")
