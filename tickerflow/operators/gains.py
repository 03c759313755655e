"""Realised gains and losses per client and ticker, using first-in, first-out (FIFO) lot matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.numbers import is_positive_finite, sum_or_zero
from tickerflow.functions.times import DAY_MS, is_plausible
from tickerflow.operators.clients import CLIENT_KEY
from tickerflow.operators.joins import lookup_join
from tickerflow.operators.running import compute_running_aggregates

_HOLDING_KEY = [*CLIENT_KEY, "stock_name"]


def client_gains(operations: DataFrame) -> DataFrame:
    """Compute matched shares, their cost, proceeds and mean holding period, and the open position per client and ticker.

    The n-th share bought, ordered by time and then price, is matched to the n-th share sold, even if the sale came first.
    Individual shares are never exploded or joined. Running totals give each lot's matched quantity, and the total
    holding time is the area between the cumulative buy and sell curves, both capped at the matched share count.
    """
    millis = F.col("transaction_timestamp")
    price = F.col("price")
    is_buy = F.col("event_type").startswith("buy_")
    is_valid = (
        (F.col("quantity") > 0) & is_positive_finite(price) & is_plausible(millis)
    )
    trades = operations.dropna(subset=_HOLDING_KEY).filter(
        is_valid & (is_buy | F.col("event_type").startswith("sell_"))
    )
    shares = F.col("quantity").cast("long")
    trades = trades.select(
        *_HOLDING_KEY,
        millis,
        price,
        F.when(is_buy, shares).otherwise(0).alias("bought"),
        F.when(is_buy, 0).otherwise(shares).alias("sold"),
        millis.alias("previous"),
    )
    aggs = {
        "bought": F.sum("bought"),
        "sold": F.sum("sold"),
        "previous": F.max("previous"),
    }
    lots = trades.groupBy(*_HOLDING_KEY, millis, price).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    lots = lots.withColumns({"buying": F.col("bought"), "selling": F.col("sold")})
    order_by = ["transaction_timestamp", "price"]
    lots = compute_running_aggregates(
        lots,
        _HOLDING_KEY,
        order_by,
        millis,
        aggs,
        include_current=False,
        ungrouped=trades,
    )
    matched_totals = trades.groupBy(*_HOLDING_KEY).agg(
        F.least(aggs["bought"], aggs["sold"]).alias("matched_shares")
    )

    def cap_at_matched(total_col: str, lot_qty: Column | int = 0) -> Column:
        return F.least(
            F.coalesce(total_col, F.lit(0)) + lot_qty, F.col("matched_shares")
        )

    buy_qty = F.col("buying")
    sell_qty = F.col("selling")
    matched_buy_qty = cap_at_matched("bought", buy_qty) - cap_at_matched("bought")
    matched_sell_qty = cap_at_matched("sold", sell_qty) - cap_at_matched("sold")
    cost = F.sum(matched_buy_qty * price)
    proceeds = F.sum(matched_sell_qty * price)
    share_days = (
        sum_or_zero(
            F.abs(cap_at_matched("bought") - cap_at_matched("sold"))
            * (millis - F.col("previous"))
        )
        / DAY_MS
    )
    unmatched_qty = buy_qty + sell_qty - matched_buy_qty - matched_sell_qty
    return (
        lookup_join(lots, matched_totals, _HOLDING_KEY)
        .groupBy(*_HOLDING_KEY, "matched_shares")
        .agg(
            cost.alias("cost"),
            proceeds.alias("proceeds"),
            F.try_divide(proceeds, cost).alias("gain_ratio"),
            F.try_divide(share_days, F.col("matched_shares")).alias("holding_days"),
            F.sum(buy_qty - sell_qty).alias("open_shares"),
            F.try_divide(F.sum(unmatched_qty * price), F.sum(unmatched_qty)).alias(
                "open_mean_price"
            ),
        )
    )
