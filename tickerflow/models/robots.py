"""Robot detection, trained on the clients that analysts have labelled.

A robot polls at a fixed interval, sends bursts of requests for one ticker or scans many tickers. Any one of these
signals is sufficient, so the model is a decision tree over each client's behavioural features. 20% of the clients
are held out for testing.
"""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.times import HOUR_MS, MINUTE_MS, period_index
from tickerflow.operators.clients import CLIENT_KEY, get_client_activity
from tickerflow.operators.running import compute_running_aggregates
from tickerflow.sources.workspace import checkpointed

BEHAVIOR_FEATURES = ("equal_pauses", "requests_in_a_minute", "tickers_in_an_hour")

# Request intervals count as equal if they share a log-scale bin of this width, which allows for timer jitter.
_INTERVAL_TOLERANCE = 0.03

_NUM_FOLDS = 5
_TREE_DEPTH = 4
_MIN_CLIENTS_PER_LEAF = 3


def detect_robot_clients(
    calls: DataFrame, operations: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return every active client with its ``BEHAVIOR_FEATURES``, ``robot_probability`` and ``is_robot``.

    The predictions are null if there are no labels to train on. ``verdict`` comes from the client's latest
    conclusive review. Clients with ``held_out`` set to true are excluded from training.
    """
    conclusive_reviews = reviews.filter(
        F.col("verdict").isin("human", "automated")
    ).groupBy(*CLIENT_KEY)
    labels = conclusive_reviews.agg(
        F.max_by("verdict", F.struct("reviewed_on", "review_id")).alias("verdict")
    )
    activity = get_client_activity(calls, operations)
    clients = checkpointed(
        _count_regular_intervals(activity)
        .join(
            _compute_peak_count(
                activity, MINUTE_MS, F.count("*"), "requests_in_a_minute"
            ),
            list(CLIENT_KEY),
        )
        .join(
            _compute_peak_count(
                activity, HOUR_MS, F.count_distinct("stock_name"), "tickers_in_an_hour"
            ),
            list(CLIENT_KEY),
        )
        .join(labels, list(CLIENT_KEY), "left")
        .withColumn("held_out", F.pmod(F.xxhash64(*CLIENT_KEY), F.lit(_NUM_FOLDS)) == 0)
    )
    is_robot = (F.col("robot_probability") > 0.5).alias("is_robot")
    return _with_robot_probability(clients).select(
        *CLIENT_KEY,
        *BEHAVIOR_FEATURES,
        "verdict",
        "held_out",
        "robot_probability",
        is_robot
    )


def _count_regular_intervals(activity: DataFrame) -> DataFrame:
    """Count the occurrences of each client's most frequent request interval, ignoring intervals under a second."""
    events = activity.select(*CLIENT_KEY, "millis", F.col("millis").alias("previous"))
    aggregates = {"previous": F.max("previous")}
    lagged = compute_running_aggregates(
        events,
        CLIENT_KEY,
        ["millis"],
        F.col("millis"),
        aggregates,
        include_current=False,
    )
    interval_seconds = (F.col("millis") - F.col("previous")) / 1000
    interval_bins = lagged.groupBy(
        *CLIENT_KEY, F.round(F.ln(interval_seconds) / _INTERVAL_TOLERANCE)
    )
    counts = interval_bins.agg(F.count_if(interval_seconds >= 1).alias("pauses"))
    return counts.groupBy(*CLIENT_KEY).agg(F.max("pauses").alias("equal_pauses"))


def _compute_peak_count(
    activity: DataFrame, period_ms: int, count_expr: Column, name: str
) -> DataFrame:
    """Return each client's maximum ``count_expr`` across tumbling windows of ``period_ms``."""
    counts = activity.groupBy(
        *CLIENT_KEY, period_index(F.col("millis"), period_ms)
    ).agg(count_expr.alias(name))
    return counts.groupBy(*CLIENT_KEY).agg(F.max(name).alias(name))


def _with_robot_probability(clients: DataFrame) -> DataFrame:
    examples = VectorAssembler(
        inputCols=list(BEHAVIOR_FEATURES), outputCol="features"
    ).transform(clients)
    training = examples.filter("verdict IS NOT NULL AND NOT held_out")
    if training.isEmpty():
        return clients.withColumn("robot_probability", F.lit(None).cast("double"))
    tree = DecisionTreeClassifier(
        maxDepth=_TREE_DEPTH, minInstancesPerNode=_MIN_CLIENTS_PER_LEAF, seed=0
    )
    model = tree.fit(
        training.withColumn("label", (F.col("verdict") == "automated").cast("double"))
    )
    # If the training set contains no robots, the probability vector has only one class.
    robot_probability = F.coalesce(
        F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
    )
    return model.transform(examples).withColumn("robot_probability", robot_probability)
