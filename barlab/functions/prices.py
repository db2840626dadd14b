"""Price, barrier and trade-result expressions.

A pip is 1.00 of price: take-profit and stop-loss distances are added to the
entry price unscaled. Bar prices are ``decimal(6,2)``; trade prices are one
digit wider, ``decimal(7,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAR_PRICE = "decimal(6,2)"
TRADE_PRICE = "decimal(7,2)"
LOT_SIZE = "decimal(3,2)"
SIDES = ("buy", "sell")


def round_half_up(x: Column, scale: int = 0) -> Column:
    """Round a decimal half away from zero (``F.round`` is HALF_UP)."""
    return F.round(x, scale)


def to_bigint(x: Column) -> Column:
    """Round a decimal to an integer half away from zero, as bigint."""
    return F.round(x, 0).cast("bigint")


def take_profit_price(side: Column, open_price: Column, tp: Column) -> Column:
    """Buy: open + tp. Sell: open - tp. Other sides give NULL."""
    return (
        F.when(side == "buy", open_price + tp)
        .when(side == "sell", open_price - tp)
        .cast(TRADE_PRICE)
    )


def stop_loss_price(side: Column, open_price: Column, sl: Column) -> Column:
    """Buy: open - sl. Sell: open + sl. Other sides give NULL."""
    return (
        F.when(side == "buy", open_price - sl)
        .when(side == "sell", open_price + sl)
        .cast(TRADE_PRICE)
    )


def upper_barrier(a: Column, b: Column) -> Column:
    """The larger of two prices; NULLs are skipped."""
    return F.greatest(a, b)


def lower_barrier(a: Column, b: Column) -> Column:
    """The smaller of two prices; NULLs are skipped."""
    return F.least(a, b)


def touches(high: Column, low: Column, upper: Column, lower: Column) -> Column:
    """A bar reaches a barrier: its high is at or above ``upper`` or its low at or below ``lower``."""
    return (high >= upper) | (low <= lower)


def exit_price(high: Column, low: Column, upper: Column, lower: Column) -> Column:
    """Exit price of the touching bar: its high when it reaches ``upper``, else its low.

    When one bar reaches both barriers the high decides.
    """
    return F.when(high >= upper, high).when(low <= lower, low).cast(TRADE_PRICE)


def trade_result(side: Column, open_price: Column, close_price: Column, tp_price: Column, sl_price: Column) -> Column:
    """Result in pips: +|open - tp| when a buy closes above its open or a sell below it, else -|open - sl|."""
    won = ((side == "buy") & (close_price > open_price)) | ((side == "sell") & (close_price < open_price))
    return F.when(won, F.abs(open_price - tp_price)).otherwise(-F.abs(open_price - sl_price)).cast(TRADE_PRICE)
