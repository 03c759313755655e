"""Logistic regression of whether a trade is a buy on the prior return and the order size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.numbers import sum_or_zero
from tickerflow.functions.trades import is_side
from tickerflow.models.logistic import fit_logistic
from tickerflow.operators.activity import get_dated_trades
from tickerflow.operators.archive import compute_daily_returns
from tickerflow.operators.joins import asof_join_facts
from tickerflow.sources.workspace import checkpointed

FEATURES = ("prior_return", "log_quantity")


def side_examples(operations: DataFrame, bars: DataFrame) -> DataFrame:
    """Build the training set of features with aggregated buy and sell counts.

    Only trades with a positive quantity and exactly one side are included.
    """
    trade_counts = (
        get_dated_trades(operations)
        .filter((F.col("quantity") > 0) & (is_side("buy") != is_side("sell")))
        .groupBy("stock_name", "trade_day", "quantity")
        .agg(
            F.count_if(is_side("buy")).alias("buys"),
            F.count_if(is_side("sell")).alias("sells"),
        )
    )
    returns = compute_daily_returns(bars).withColumnRenamed(
        "daily_return", "prior_return"
    )
    return (
        asof_join_facts(
            checkpointed(trade_counts),
            returns,
            "stock_name",
            "trade_day",
            "bar_date",
            same_day=False,
        )
        .filter(F.col("prior_return").isNotNull())
        .select("prior_return", F.ln("quantity").alias("log_quantity"), "buys", "sells")
    )


def fit_trade_side_model(operations: DataFrame, bars: DataFrame) -> DataFrame:
    """Fit the model and return its coefficients (null if there is no unique optimum) and the number of trades used."""
    examples = checkpointed(side_examples(operations, bars))
    coefficients = fit_logistic(examples, FEATURES, "buys", "sells")
    terms = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(None if coefficients is None else coefficients[i])
            .cast("double")
            .alias("coefficient"),
        )
        for i, term in enumerate(("intercept", *FEATURES))
    ]
    training_count = examples.agg(
        sum_or_zero(F.col("buys") + F.col("sells")).alias("training_rows")
    )
    return training_count.select(F.inline(F.array(*terms)), "training_rows")
