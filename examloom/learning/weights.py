"""Impute untrusted weights so that body mass rules can be evaluated."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.profile import (
    PLAUSIBLE_RANGES,
    SEX_SPELLINGS,
    is_held_out,
    is_plausible,
    sex_group,
)
from examloom.functions.status import is_true
from examloom.schemas import PROFILES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.store import TableStore

# The piecewise linear fit can change slope at these heights and ages.
SPLINE_KNOTS = {"height": (100, 130, 150, 165, 180), "age": (1, 18, 50)}
L2_REG_PARAM = 0.01


def is_trusted_weight() -> Column:
    """Check that the weight is plausible and that weight and height are not both at their defaults."""
    is_default = F.lit(True)
    for measure in ("weight", "height"):
        is_default &= F.col(measure).eqNullSafe(PROFILES.defaults[measure])
    return is_true(is_plausible("weight")) & ~is_default


def weight_features() -> Column:
    """Build the feature vector from height, age and sex. Weight itself is never used as a feature."""
    features = [sex_group() == group for group in SEX_SPELLINGS]
    for measure, knots in SPLINE_KNOTS.items():
        is_valid = is_true(is_plausible(measure))
        value = F.when(is_valid, F.col(measure))
        features += [is_valid, *(F.greatest(value - knot, F.lit(0)) for knot in knots)]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def impute_weight(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing, implausible or default weights (role 'fill') with a linear regression fitted in one pass.

    A fixed quarter of the trusted weights is held out of training and also predicted (role 'test'), so that
    the accuracy of the estimates can be evaluated.
    """
    profiles = TableStore(spark, source, settings)[PROFILES]
    role = (
        F.when(~is_trusted_weight(), "fill")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    dataset = profiles.select(
        "user_id", role.alias("role"), "weight", weight_features().alias("features")
    )
    training = dataset.filter("role = 'train'")
    to_predict = dataset.filter("role != 'train'")

    min_weight, max_weight = training.agg(F.min("weight"), F.max("weight")).first()
    if min_weight == max_weight:
        predictions = to_predict.withColumn(
            "prediction", F.lit(float(min_weight or PROFILES.defaults["weight"]))
        )
    else:
        regression = LinearRegression(
            labelCol="weight", regParam=L2_REG_PARAM, solver="normal"
        )
        predictions = regression.fit(training).transform(to_predict)
    lower_bound, upper_bound = (
        F.lit(float(bound)) for bound in PLAUSIBLE_RANGES["weight"]
    )
    clipped = F.greatest(lower_bound, F.least(upper_bound, "prediction")).alias(
        "estimated_weight"
    )
    return predictions.select(
        "user_id", "role", F.col("weight").alias("stored_weight"), clipped
    )
