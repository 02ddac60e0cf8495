"""Predict how likely a user is to select an item, so the most appealing items rank first in a package."""

from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.profile import is_held_out, is_plausible, sex_group
from examloom.functions.status import is_selected
from examloom.schemas import ITEMS, PROFILES, Table
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.small import create_local_df
from examloom.sources.store import TableStore
from examloom.states import HIGH, READY, SELECTED

FEATURE_COLUMNS = ("name", "high_risk", "sex_group", "decades")
MIDDLE_AGE = 45

# Feature hashing needs no vocabulary of exam names, so an unseen exam is scored like an average one.
NUM_HASHED_FEATURES = 2**14
L2_REG_PARAM = 0.002
MAX_ITERATIONS = 30
TOLERANCE = 1e-5
MIN_PROBABILITY = 1e-6

SELECTION_MODEL = Table("selection_model", "path string")


def build_offer_features(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner-join items to user profiles and add the feature columns. Item status is never used as a feature."""
    decades = F.when(is_plausible("age"), (F.col("age") - MIDDLE_AGE) / 10).otherwise(
        0.0
    )
    user_features = profiles.select("user_id", sex_group(), decades.alias("decades"))
    return items.withColumn("high_risk", F.col("risktype").eqNullSafe(HIGH)).join(
        user_features, "user_id"
    )


def train_selection_model(offers: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on offers, using the `selected` column as the label.

    Identical offers are aggregated into weighted rows, so iteration cost doesn't grow with the data. One synthetic
    row per class keeps the fit well-defined when the data has only one class or is empty.
    """
    spark = offers.sparkSession
    training = offers.groupBy(
        *FEATURE_COLUMNS, F.col("selected").cast("double").alias("label")
    ).count()
    pseudo_counts = create_local_df(
        spark, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    regression = LogisticRegression(
        featuresCol="hashed",
        weightCol="count",
        regParam=L2_REG_PARAM,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    with scratch_scope():
        training = materialize(
            training.unionByName(pseudo_counts, allowMissingColumns=True).hint(
                "rebalance"
            )
        )
        return regression.fit(_hash_features(training))


def score_offers(model: LogisticRegressionModel, offers: DataFrame) -> DataFrame:
    """Add the selection `probability` to the output of `build_offer_features`."""
    scored = model.transform(_hash_features(offers))
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.greatest(
        F.lit(MIN_PROBABILITY), F.least(F.lit(1 - MIN_PROBABILITY), probability)
    )
    return scored.select(*offers.columns, clipped.alias("probability"))


def load_selection_model(store: TableStore) -> LogisticRegressionModel:
    """Load the latest model that `predict_item_selection` saved in this state directory."""
    model_record = store[SELECTION_MODEL].first()
    if model_record is None:
        raise LookupError(f"no selection model has been saved in {store.root}")
    return LogisticRegressionModel.load(model_record.path)


def predict_item_selection(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on past selections, save the model, and score every open or selected item.

    A fixed quarter of the users is excluded from training and flagged `held_out` for model evaluation.
    """
    store = TableStore(spark, source, settings)
    eligible_items = store[ITEMS].filter(F.col("status").isin(READY, SELECTED))
    offers = build_offer_features(eligible_items, store[PROFILES]).select(
        ITEMS.key,
        "user_id",
        is_held_out().alias("held_out"),
        is_selected().alias("selected"),
        *FEATURE_COLUMNS,
    )
    model = train_selection_model(offers.filter("NOT held_out"))
    path = f"{store.root}/models/selection-{uuid4().hex}"
    model.save(path)
    store.commit(
        "predict_item_selection",
        {SELECTION_MODEL: create_local_df(spark, [(path,)], "path string")},
    )
    return score_offers(model, offers).drop(*FEATURE_COLUMNS)


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="hashed",
        numFeatures=NUM_HASHED_FEATURES,
    ).transform(df)
