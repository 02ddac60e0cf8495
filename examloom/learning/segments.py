"""Health segments of the adult users, for designing standard packages."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.profile import body_mass_index, is_plausible
from examloom.functions.text import parse_comma_list
from examloom.schemas import PROFILES
from examloom.session import run_concurrently
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.store import TableStore

ADULT_AGE = 18
NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("age", "bmi", "disease_count")

# K-means converges to a local optimum, so fit with several seeds and keep the model with the lowest cost.
SEEDS = (1, 2, 3, 4)
MAX_ITERATIONS = 40
CONVERGENCE_TOLERANCE = 0.01


def build_adult_features(profiles: DataFrame) -> DataFrame:
    """Return the age, BMI and disease count of each adult with plausible measurements."""
    plausible = is_plausible("age") & is_plausible("height") & is_plausible("weight")
    return profiles.filter(plausible & (F.col("age") >= ADULT_AGE)).select(
        "user_id",
        "age",
        body_mass_index().alias("bmi"),
        F.size(parse_comma_list("suffereddiseases")).alias("disease_count"),
    )


@scratch_scope()
def segment_profiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster adults into up to five segments using k-means on standardised age, BMI and disease count.

    Training runs on the distinct feature vectors, weighted by user count. Measurements are bounded integers,
    so the training set stays small regardless of the number of users.
    """
    adults = build_adult_features(TableStore(spark, source, settings)[PROFILES])
    weighted_points = materialize(
        adults.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("users"))
    )
    segments = min(weighted_points.count(), NUM_SEGMENTS)
    if segments < 2:
        return adults.withColumn("segment", F.lit(0))
    features = _standardize_features(weighted_points)
    training = weighted_points.select(features.alias("features"), "users")
    models = run_concurrently(
        spark, (partial(_fit_kmeans, training, segments, seed) for seed in SEEDS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(adults.withColumn("features", features)).drop(
        "features"
    )


def _standardize_features(weighted_points: DataFrame) -> Column:
    """Return the feature vector scaled to zero mean and unit variance across users. Constant features become 0."""
    moments = weighted_points.selectExpr(
        *(
            f"""struct(sum(double({name}) * users) / sum(users), sum(double({name}) * {name} * users) / sum(users),
            min({name}) < max({name}))"""
            for name in FEATURE_COLUMNS
        )
    ).first()
    scaled = [
        (
            (F.col(name) - mean) / math.sqrt(mean_square - mean**2)
            if has_variance
            else F.lit(0.0)
        )
        for name, (mean, mean_square, has_variance) in zip(
            FEATURE_COLUMNS, moments, strict=True
        )
    ]
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(training: DataFrame, segments: int, seed: int) -> KMeansModel:
    # Each initialisation step finds at least one new centroid, even when a single outlier dominates the distances.
    kmeans = KMeans(
        k=segments,
        initSteps=segments - 1,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    return kmeans.setWeightCol("users").setPredictionCol("segment").fit(training)
