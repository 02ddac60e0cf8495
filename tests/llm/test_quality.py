"""Tests for the boosted trees and the quality classifier. The low-quality text is synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from examloom.llm.boosting import BoostingParams, Forest
from examloom.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from examloom.llm.queries import is_held_out, quality_scores, read_table
from examloom.sources.small import create_local_df
from tests.llm.support import random_text, create_documents_df
from tests.support.compare import rows_of, values


def noisy_uppercase_text(seed):
    return random_text(80, seed).upper().replace(" ", "!! ")


def test_forest_learns_feature_interaction_and_round_trips_through_json():
    samples = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > -0.5)).astype(float)
    forest = Forest.from_json(
        BoostingParams().fit(samples[:3000], labels[:3000]).to_json()
    )
    scores = forest.probabilities(samples[3000:])
    assert np.mean((scores > 0.5) == labels[3000:]) > 0.98

    def predict_by_traversal(sample):
        margin = float(forest.bias)
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert scores[:50] == pytest.approx(
        [predict_by_traversal(sample) for sample in samples[3000:3050]]
    )


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, stored, tmp_path):
    scored_rows = rows_of(quality_scores(spark, corpus_dir))
    assert values(scored_rows, "doc_id") == values(stored("documents"), "doc_id")
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    labels_by_id = dict(values(stored("labels"), "doc_id", "quality"))
    for label, min_recall in ((1, 0.97), (0, 0.7)):
        predictions = [
            row["predicted"]
            for row in scored_rows
            if row["held_out"] and labels_by_id.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_table(spark, corpus_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    documents_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert values(quality_scores(spark, str(tmp_path)), "doc_id", "score") == values(
        scored_rows, "doc_id", "score"
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (
            doc_id,
            random_text(80, doc_id) if doc_id % 2 else noisy_uppercase_text(doc_id),
        )
        for doc_id in range(60)
    ]
    rows += [
        (1, random_text(80, 1)),
        (None, random_text(80, "no id")),
        (61, None),
        (62, ""),
        (63, random_text(200_000, "long")),
    ]
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(60)),
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (99, 0),
    ]
    documents_df = create_documents_df(spark, rows).withColumns(
        {name: F.lit(7) for name in ("score", "label", "row", "quality")}
    )
    labels_df = create_local_df(spark, label_rows, "doc_id long, quality int")

    model = fit_quality_model(documents_df, labels_df, max_examples=40)
    scores = dict(values(score_quality(documents_df, model), "doc_id", "score"))
    assert 0 <= scores[61] == scores[62] <= 1
    filtered_rows = rows_of(
        filter_by_quality_score(documents_df, model).filter("text != ''")
    )
    assert values(filtered_rows, "doc_id") == sorted(
        [*range(1, 60, 2), 1, 63, None], key=repr
    )
    assert set(values(filtered_rows, "score", "label", "row")) == {(7, 7, 7)}

    untrained_model = fit_quality_model(documents_df.limit(0), labels_df)
    assert filter_by_quality_score(documents_df, untrained_model).count() == len(rows)
    assert rows_of(score_quality(documents_df.limit(0), untrained_model)) == []
