"""Frequent itemset mining over users' diseases and habits."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.profile import profile_traits
from examloom.schemas import PROFILES
from examloom.session import get_parallelism
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.store import TableStore

# A frequent itemset must occur in at least 1 / MIN_SUPPORT_DENOMINATOR of profiles, and at least MIN_SUPPORT_COUNT times.
MIN_SUPPORT_DENOMINATOR = 200
MIN_SUPPORT_COUNT = 3


@scratch_scope()
def frequent_condition_sets(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the trait combinations found in at least 0.5 percent of profiles, as candidates for new guidelines.

    Parallel FP-growth finds itemsets of any size in two passes, and shuffles prefix trees instead of profiles.
    """
    store = TableStore(spark, source, settings)
    baskets_df = materialize(store[PROFILES].select(profile_traits().alias("items")))
    profile_count = baskets_df.count()
    min_count = max(
        math.ceil(profile_count / MIN_SUPPORT_DENOMINATOR), MIN_SUPPORT_COUNT
    )
    # FPGrowth uses ceil(minSupport * row count) as its threshold; subtracting 0.5 keeps that exact despite float error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(profile_count, min_count),
        numPartitions=get_parallelism(spark),
    )
    itemsets_df = (
        fp_growth.fit(baskets_df)
        .freqItemsets.filter(F.col("freq") >= min_count)
        .select(
            F.array_join(F.sort_array("items"), ",").alias("conditions"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("profile_count"),
            (F.col("freq") / profile_count).alias("support"),
        )
    )
    return store.keep_result("frequent_condition_sets", itemsets_df)
