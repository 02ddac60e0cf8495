"""Mix sources to target weights using Pareto order sampling, implemented entirely in Spark SQL.

A source whose target is 2.4 times its size contributes two full copies of every document, plus a sample for the
remaining 0.4. Following Rosén, "On sampling with probability proportional to size" (1997), documents are ranked by
random odds divided by their inclusion odds, and the lowest ranks are selected. The sample size is fixed in the same
unit as the targets, words by default; with a `size` of 1 it is a fixed number of documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examloom.llm.documents import (
    checkpoint,
    pack_row,
    deterministic_uniform,
    unpack_row,
    word_count,
)


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by name with nulls last.

    The sort is distributed. A source's index is its index within its partition plus the sizes of earlier partitions.
    """
    sorted_sources = (
        documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed = checkpoint(
        sorted_sources.withColumns(
            {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("part").agg(
        F.count("*").alias("sources"), F.min("id").alias("first_id")
    )
    offset = (
        F.sum("sources").over(Window.orderBy("part"))
        - F.col("sources")
        - F.col("first_id")
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("id") + F.col("shift")) % len(weight_cycle)
    ]
    return indexed.join(partition_stats.withColumn("shift", offset), "part").select(
        "source", weight.alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    preference: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `copies` (count in the mix), `source_size` and `target` to each document (`doc_id`, `source`).

    A `share` of the total size is allocated to sources by `weights` (`source`, `weight`). Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed by weight. A source deviates from its target
    by at most half a document. Beyond the full copies, a document's inclusion probability is proportional to its
    `preference`. This defaults to the logarithm of its size, which favors full texts over fragments.

    Null is treated as a regular source. Sources without a positive weight and documents without a positive size get
    no copies. Documents without a positive, finite preference get only the full copies. The random draw depends only
    on the seed, id and size, so reruns are deterministic. Duplicate rows all count and are kept or dropped together.

    Scales to as many sources as documents; no single task holds all sources or all documents.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    optional_cols = (
        {} if preference is None else {"preference": preference.cast("double")}
    )
    rows = pack_row(documents, source=F.struct("source"), size=size, **optional_cols)
    raw_preference = F.log1p("size") if preference is None else F.col("preference")
    rows = rows.withColumns(
        {
            "preference": F.when(
                (raw_preference > 0) & (raw_preference < float("inf")), raw_preference
            ),
            "random": deterministic_uniform(F.lit(seed), "row.doc_id", "size"),
        }
    )
    doc_stats = checkpoint(rows.drop("row"))
    targets = _compute_targets(doc_stats, weights, share, max_copies)
    sampling_plan = checkpoint(
        targets.join(
            _find_sample_cutoffs(_add_pareto_rank(doc_stats, targets)), "source", "left"
        )
    )

    is_sampled = (F.col("bin") < F.col("last_bin")) | (
        F.col("rank") <= F.col("last_rank")
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole") + F.when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
    output_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_row(
        _add_pareto_rank(rows, sampling_plan), **output_cols, copies=copies.cast("int")
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a zero-based `copy` index."""
    return mixed.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _compute_targets(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, split into `whole` copies and a `remainder` to sample."""
    totals = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("preference")).alias("preferred_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("bins"),
    )
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(F.struct("source").alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )

    cap = F.when(
        F.col("weight").isNotNull(), F.col("source_size") * max_copies
    ).otherwise(0)
    sources = checkpoint(
        totals.join(source_weights, "source", "left").withColumn("cap", cap)
    )
    return (
        sources.withColumn(
            "target",
            F.least(
                F.col("cap").cast("double"),
                _solve_water_filling_level(sources, share) * F.col("weight"),
            ),
        )
        .withColumn("whole", F.floor(F.try_divide("target", "source_size")))
        .withColumn(
            "remainder", F.col("target") - F.col("whole") * F.col("source_size")
        )
    )


def _solve_water_filling_level(sources: DataFrame, share: float) -> float:
    """Find the level where the targets, min(`cap`, level * `weight`), sum to `share` of the total or are all capped.

    Each iteration splits the remaining budget among the uncapped sources. This is Newton's method, so it converges in
    a few iterations.
    """
    level = 0.0
    while True:
        is_uncapped = F.col("cap") > level * F.col("weight")
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_uncapped, 0).otherwise(F.col("cap"))
        )
        (next_level,) = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(is_uncapped, F.col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _add_pareto_rank(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the Pareto `rank` (null for documents ineligible for sampling) and its histogram `bin`.

    The odds ratio q is stored as q / (1 + q), which preserves the ordering and lies between 0 and 1.
    """
    raw_prob = F.try_divide(F.col("remainder") * F.col("preference"), "preferred_size")
    inclusion_prob = F.when(raw_prob > 0, F.least(raw_prob, F.lit(1.0)))
    random = F.col("random")
    odds_ratio = (random / (1 - random)) * ((1 - inclusion_prob) / inclusion_prob)
    ranked = rows.join(targets, "source").withColumn(
        "rank", odds_ratio / (1 + odds_ratio)
    )
    return ranked.withColumn("bin", F.floor(F.col("rank") * F.col("bins")))


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's sample cutoff: its `last_bin` and the `last_rank` selected from that bin, if any.

    A histogram locates the cutoff bin, so only that bin is sorted. For a source with n rows, a bin holds about sqrt(n).
    """

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    ranked = ranked.filter("rank IS NOT NULL")
    histogram = ranked.groupBy("source", "remainder", "bin").agg(
        F.sum("size").alias("size")
    )
    cutoff_bins = checkpoint(
        histogram.withColumn("room", F.col("remainder") - sum_preceding_sizes("bin"))
        .filter("room > 0")
        .groupBy("source")
        .agg(F.max("bin").alias("bin"), F.min("room").alias("room"))
    )
    cutoff_candidates = ranked.join(cutoff_bins, ["source", "bin"]).groupBy(
        "source", "bin", "room", "rank"
    )
    return (
        cutoff_candidates.agg(F.sum("size").alias("size"))
        .withColumn(
            "fits", sum_preceding_sizes("rank") + F.col("size") / 2 <= F.col("room")
        )
        .groupBy("source", F.col("bin").alias("last_bin"))
        .agg(F.max(F.when(F.col("fits"), F.col("rank"))).alias("last_rank"))
    )
