"""Investment advice for watchlist stocks, based on price summaries and client activity.

A logistic regression trained on all tickers and trading days predicts whether the price will be higher a given
number of bars later. It is evaluated on a holdout set of the most recent days. Every output row includes the
test accuracy and the accuracy of a majority-class baseline. Because prices are hard to predict, no advice is
given unless the model beats that baseline.
"""

import itertools
import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.numbers import is_finite, is_positive_finite
from tickerflow.models.logistic import log_odds, probability
from tickerflow.operators.activity import aggregate_daily_trades, get_dated_checks
from tickerflow.operators.archive import get_latest_bars, summarise_rolling_window
from tickerflow.operators.joins import lookup_join
from tickerflow.schemas import DATE, LONG, TEXT, build_struct
from tickerflow.sources.workspace import checkpointed

PRICE_FEATURES = ("yearly_return", "price_spread", "gap_to_mean", "gap_to_high")

# Channels have different clients, so each gets its own buy pressure feature; if combined, the larger would dominate.
FEATURES = (*PRICE_FEATURES, "attention", "buy_pressure", "older_buy_pressure")

_ACTIVITY_COLUMNS = ("checks", "buys", "sells", "older_buys", "older_sells")
_ACTIVITY_DAYS = 30
_TEST_FRACTION = 0.2
_L2_REG_PARAM = 0.01
_MAX_ITERATIONS = 100

# A day counts as covered by the activity tables if it has at least this fraction of a typical day's events.
_MIN_COVERAGE_FRACTION = 0.01

_log = logging.getLogger(__name__)


def build_advice_examples(
    bars: DataFrame,
    calls: DataFrame,
    operations: DataFrame,
    horizon_bars: int,
    older_operations: DataFrame | None = None,
) -> DataFrame:
    """Build one example per bar: the features known at its close and whether the price ``rose`` by ``outcome_date``.

    Days after the activity tables end are treated as missing rather than zero, so later bars carry forward the
    last known month of activity.
    """
    price = F.col("adjclose")
    mean_price = F.col("mean_price")
    summaries = summarise_rolling_window(
        get_latest_bars(bars).filter(is_positive_finite(price))
    )
    ticker_window = Window.partitionBy("stock_name").orderBy("day")

    def lead_by_horizon(column: str) -> Column:
        return F.expr(f"lead({column}, {horizon_bars:d}) IGNORE NULLS").over(
            ticker_window
        )

    def rolling_log_count(column: str) -> Column:
        return F.log1p(F.coalesce(F.sum(column).over(ticker_window), F.lit(0)))

    return (
        summaries.withColumn("day", F.col("bar_date"))
        .unionByName(
            _compute_activity_deltas(calls, operations, older_operations),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "price_spread": F.col("stddev_price") / mean_price,
                "gap_to_mean": F.ln(price / mean_price),
                "gap_to_high": F.ln(price / F.col("max_price")),
                "attention": rolling_log_count("checks"),
                "buy_pressure": rolling_log_count("buys") - rolling_log_count("sells"),
                "older_buy_pressure": rolling_log_count("older_buys")
                - rolling_log_count("older_sells"),
                "rose": lead_by_horizon("adjclose") > price,
                "outcome_date": lead_by_horizon("bar_date"),
            }
        )
        .filter(is_finite(sum(map(F.col, FEATURES))))
        .select("stock_name", "bar_date", *FEATURES, "rose", "outcome_date")
    )


def generate_investment_advice(
    watchlist: DataFrame,
    bars: DataFrame,
    calls: DataFrame,
    operations: DataFrame,
    older_operations: DataFrame | None = None,
    horizon_bars: int = 10,
    min_probability: float = 0.55,
) -> DataFrame:
    """Return one row per watchlist stock as of its latest bar, with ``advice`` set to ``invest`` or ``wait``.

    The advice is ``no_data`` for a stock without prices, and ``no_signal`` unless the model beats the baseline
    on the test set.
    """
    examples = checkpointed(
        build_advice_examples(bars, calls, operations, horizon_bars, older_operations)
    )
    labelled = examples.filter(F.col("rose").isNotNull())
    split_date = F.lit(_find_test_split_date(labelled)).cast("date")
    # Training outcomes end before the test period starts, so no price move leaks between the two sets.
    rise_probability, majority_class = _fit(
        labelled.filter(F.col("outcome_date") < split_date)
    )
    metrics = labelled.filter(F.col("bar_date") >= split_date).agg(
        F.count("*").alias("test_rows"),
        F.avg(((rise_probability > 0.5) == F.col("rose")).cast("int")).alias(
            "test_accuracy"
        ),
        F.avg((F.col("rose") == majority_class).cast("int")).alias("baseline_accuracy"),
    )
    metric_columns = [
        F.lit(value).cast(dtype).alias(name)
        for (name, dtype), value in zip(metrics.dtypes, metrics.first())
    ]

    latest = (
        lookup_join(examples, watchlist.select("stock_name"), "stock_name", "left_semi")
        .groupBy("stock_name")
        .agg(
            F.max("bar_date").alias("as_of"),
            *(F.max_by(name, "bar_date").alias(name) for name in FEATURES),
        )
        .withColumn("rise_probability", rise_probability)
    )
    score = F.col("rise_probability")
    recommendation = F.when(score >= min_probability, "invest").otherwise("wait")
    beats_baseline = F.col("test_accuracy") > F.col("baseline_accuracy")
    advice = (
        F.when(score.isNull(), "no_data")
        .when(beats_baseline, recommendation)
        .otherwise("no_signal")
    )
    scored_watchlist = watchlist.join(latest, "stock_name", "left").select(
        "*", *metric_columns
    )
    return scored_watchlist.select(
        "stock_name",
        "company_name",
        "as_of",
        advice.alias("advice"),
        score,
        *FEATURES,
        *metrics.columns,
    )


def _compute_activity_deltas(
    calls: DataFrame, operations: DataFrame, older_operations: DataFrame | None
) -> DataFrame:
    """Return signed deltas whose running sum is a rolling one-month activity count.

    Each day's counts are added on the next ``day`` and subtracted a month later.
    """
    checks = get_dated_checks(calls).groupBy(
        "stock_name", F.col("check_day").alias("day")
    )
    trades = aggregate_daily_trades(operations).select(
        "stock_name", F.col("trade_day").alias("day"), "buys", "sells"
    )
    if older_operations is not None:
        older_trades = aggregate_daily_trades(older_operations).selectExpr(
            "stock_name", "trade_day day", "buys older_buys", "sells older_sells"
        )
        trades = trades.unionByName(older_trades, allowMissingColumns=True)
    delays_and_signs = F.stack(
        F.lit(2), F.lit(1), F.lit(1), F.lit(1 + _ACTIVITY_DAYS), F.lit(-1)
    )
    daily = checks.agg(F.count("*").alias("checks")).unionByName(
        trades, allowMissingColumns=True
    )
    daily = checkpointed(
        daily.to(
            build_struct(
                stock_name=TEXT, day=DATE, **dict.fromkeys(_ACTIVITY_COLUMNS, LONG)
            )
        )
    )
    return (
        daily.select("*", delays_and_signs.alias("delay", "sign"))
        .filter(
            F.date_add("day", F.col("delay") - 1)
            <= F.lit(_find_activity_end_date(daily)).cast("date")
        )
        .select(
            "stock_name",
            F.date_add("day", "delay").alias("day"),
            *(
                (F.col(column) * F.col("sign")).alias(column)
                for column in _ACTIVITY_COLUMNS
            ),
        )
    )


def _find_activity_end_date(daily: DataFrame) -> date | None:
    """Return the last day the activity tables cover, using daily totals so a few misdated events cannot shift it."""
    totals = (
        daily.fillna(0)
        .groupBy("day")
        .agg(F.sum(sum(map(F.col, _ACTIVITY_COLUMNS))))
        .collect()
    )
    typical_count = sum(count**2 for _, count in totals) / max(
        sum(count for _, count in totals), 1
    )
    return max(
        (
            day
            for day, count in totals
            if count >= _MIN_COVERAGE_FRACTION * typical_count
        ),
        default=None,
    )


def _find_test_split_date(labelled: DataFrame) -> date | None:
    """Return the start date of the most recent 20% of examples, collecting only one count per trading day."""
    daily_counts = sorted(labelled.groupBy("bar_date").count().collect(), reverse=True)
    test_size = _TEST_FRACTION * sum(count for _, count in daily_counts)
    cumulative_counts = itertools.accumulate(count for _, count in daily_counts)
    return next(
        (
            day
            for (day, _), total in zip(daily_counts, cumulative_counts)
            if total >= test_size
        ),
        None,
    )


def _fit(training: DataFrame) -> tuple[Column, Column]:
    """Fit the model and return the rise probability and majority class; both are null if ``training`` is empty."""
    positive_rate = training.agg(F.avg(F.col("rose").cast("int"))).first()[0]
    class_prior = F.lit(positive_rate).cast("double")
    if positive_rate in (None, 0, 1):
        return class_prior, class_prior > 0.5
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training)
    model = LogisticRegression(regParam=_L2_REG_PARAM, maxIter=_MAX_ITERATIONS).fit(
        assembled.withColumn("label", F.col("rose").cast("double"))
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        _log.warning(
            "the advice model has not converged after %d iterations", _MAX_ITERATIONS
        )
    return (
        probability(log_odds([model.intercept, *model.coefficients], FEATURES)),
        class_prior > 0.5,
    )
