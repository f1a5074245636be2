"""Binary logistic regression classifiers, trained on earlier events and evaluated on later ones."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import geo, utc
from tremorlake.functions.measures import weighted_mean
from tremorlake.operators.buckets import summarise
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import Table, Version, next_version

log = logging.getLogger(__name__)

SCORES = Table("scores", "id string, label int, probability double, baseline double")
QUALITY = Table(
    "quality", "predictor string, area_under_roc double, mean_squared_error double"
)

AREA_CELL_DEGREES = 10.0
AREA_HASH_BUCKETS = 1_024

# L2 regularization strength, as a prior weight in events. Its effect shrinks as the training set grows.
PRIOR_EVENTS = 1.0
OPTIMISER_PARAMS = {"maxIter": 30, "tol": 1e-4, "standardization": False}

# Magnitude and depth, scaled to roughly unit range. Nulls are imputed with a typical value and flagged.
MAGNITUDE_DEPTH_FEATURES = {
    "size": "rint(least(greatest(coalesce(magnitude, 3), -2), 10) * 10) / 10 - 4",
    "size_unknown": "magnitude IS NULL",
    "deepness": "rint(least(greatest(coalesce(depth, 30), 0), 800) / 20) / 5",
    "depth_unknown": "depth IS NULL",
}
SOLAR_HOUR = (
    f"pmod(rint(unix_seconds(time) / {utc.SECONDS_PER_HOUR} + longitude / 15), 24)"
)


@dataclass(frozen=True)
class ClassificationTask:
    """SQL expressions for the label (null excludes an event), the features and a baseline ranking score.

    Features are discretized so that events aggregate into a weighted training set of bounded
    size, making the cost of an optimiser iteration independent of the number of events.
    """

    label: str
    features: Mapping[str, str]
    baseline: str


TSUNAMI_FLAG = ClassificationTask(
    label="if(magnitude IS NOT NULL AND tsunami IN (0, 1), tsunami, NULL)",
    features=MAGNITUDE_DEPTH_FEATURES,
    baseline="magnitude",
)

# Blasts are small but not tiny, lie within a few km of the surface, and are set off in daylight.
QUARRY_BLAST = ClassificationTask(
    label="if(depth IS NULL, NULL, CASE type WHEN 'quarry blast' THEN 1 WHEN 'earthquake' THEN 0 END)",
    features={
        **MAGNITUDE_DEPTH_FEATURES,
        "tiny": "coalesce(magnitude < 2, false)",
        "near_surface": "rint(least(greatest(depth, -5), 10)) / 3",
        "below_quarries": "rint(least(greatest(depth, 2), 10)) / 3",
        "solar_sine": f"coalesce(sin(radians(15 * {SOLAR_HOUR})), 0)",
        "solar_cosine": f"coalesce(cos(radians(15 * {SOLAR_HOUR})), 0)",
    },
    baseline="-depth",
)


def train_and_score(
    events: DataFrame, task: ClassificationTask, split_date: date, target: str
) -> Version:
    """Train on events before `split_date`, score the rest, and publish the model, `SCORES` and `QUALITY`."""
    labelled = events.withColumn("label", F.expr(task.label)).filter(
        "label IS NOT NULL"
    )
    is_training = F.col("time") < utc.start_of_day(split_date)
    group_cols = ["label", "area", *task.features]
    training = summarise(_with_features(labelled.filter(is_training), task), group_cols)
    with next_version(events.sparkSession, target) as version:
        positive_rate = version.notes["training_share"] = _train(
            materialized(training), task, version.path("model")
        )
        predictions = score(labelled.filter(~is_training), task, version)
        scores = version.replace(
            SCORES, predictions.withColumn("baseline", F.expr(task.baseline))
        )
        for row in version.replace(QUALITY, quality(scores, positive_rate)).collect():
            log.info("%s: area under ROC %s, mean squared error %s", *row)
    return version


def score(
    events: DataFrame, task: ClassificationTask, model_version: Version
) -> DataFrame:
    """Add the positive-class `probability` from a saved model, or a constant if training saw only one class."""
    positive_rate = model_version.notes["training_share"]
    if positive_rate in (0, 1):
        return events.withColumn("probability", F.lit(positive_rate))
    model = LogisticRegressionModel.load(model_version.path("model"))
    predictions = model.transform(
        _with_feature_vector(_with_features(events, task), task)
    )
    return predictions.select(
        *events.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def quality(scores: DataFrame, training_positive_rate: float) -> DataFrame:
    """Compute ROC AUC and mean squared error (MSE) for the model and the baseline.

    The baseline uses its ranking score for AUC and always predicts the training positive rate for MSE.
    Scores are rounded to four decimals to bound the number of values to rank.
    """
    predictions = scores.selectExpr(
        "label",
        f"stack(2, 'model', probability, probability, 'baseline', baseline, {training_positive_rate!r}D)"
        " AS (predictor, ranking, answer)",
    )
    score_bins = predictions.groupBy(
        "predictor", F.expr("rint(ranking * 10000) AS level")
    ).agg(
        F.sum("label").alias("positives"),
        F.expr("sum(1 - label) AS negatives"),
        F.expr("sum(pow(answer - label, 2)) AS squared_error"),
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("predictor").orderBy("level")
    )
    return (
        score_bins.withColumn(
            "outranked", cumulative_negatives - F.col("negatives") / 2
        )
        .groupBy("predictor")
        .agg(
            F.expr(
                "try_divide(sum(positives * outranked), double(sum(positives)) * sum(negatives)) AS area_under_roc"
            ),
            F.expr(
                "sum(squared_error) / sum(positives + negatives) AS mean_squared_error"
            ),
        )
    )


def _train(training: DataFrame, task: ClassificationTask, path: str) -> float:
    """Fit a model and save it to `path` if both classes are present. Return the positive rate."""
    num_events, positive_rate = training.agg(
        F.sum("events"), F.zeroifnull(weighted_mean("label", "events"))
    ).first()
    if 0 < positive_rate < 1:
        estimator = LogisticRegression(
            weightCol="events", regParam=PRIOR_EVENTS / num_events, **OPTIMISER_PARAMS
        )
        estimator.fit(_with_feature_vector(training, task)).save(path)
    return positive_rate


def _with_features(events: DataFrame, task: ClassificationTask) -> DataFrame:
    """Add the task's feature columns and the event's grid cell as `area`."""
    area = F.when(
        geo.has_valid_coordinates(), F.concat_ws(" ", *geo.grid_cell(AREA_CELL_DEGREES))
    )
    feature_cols = {
        name: F.expr(f"double({expr})") for name, expr in task.features.items()
    }
    return events.withColumns({**feature_cols, "area": area})


def _with_feature_vector(features: DataFrame, task: ClassificationTask) -> DataFrame:
    hashed = FeatureHasher(
        numFeatures=AREA_HASH_BUCKETS, inputCols=["area"], outputCol="area_slots"
    ).transform(features)
    return VectorAssembler(
        inputCols=[*task.features, "area_slots"], outputCol="features"
    ).transform(hashed)
