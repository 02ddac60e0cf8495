"""Quality classifier: gradient-boosted trees trained only on document-level text statistics."""

import string
from collections import Counter
from math import log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examloom.llm.batches import map_slices
from examloom.llm.boosting import BoostingParams, Forest
from examloom.llm.documents import checkpoint, pack_row, text_or_empty, unpack_row

# Byte categories. The fraction of a text's bytes in each category is a feature.
BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&@^~=+_\\/",
    "markup": b"|<>{}[]",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *(f"{kind}_share" for kind in BYTE_KINDS),
    "log_words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "word_entropy",
    "words_per_line",
    "duplicate_line_share",
    "closed_line_share",
    "compressed_share",
)

_BYTE_KIND_MATRIX = np.array(
    [[byte in members for members in BYTE_KINDS.values()] for byte in range(256)], float
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict `labels.quality` (0 or 1, keyed by `doc_id`) on at most `max_examples` documents.

    Sampling is deterministic: the ids with the smallest hashes are used. Only the feature vectors are collected to the
    driver, about 200 bytes each. Duplicate rows count as one example. Documents with a null id, or with only null or
    conflicting labels, are excluded. If there are no training examples, the model accepts every document.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = mean_labels.filter(F.col("label").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = checkpoint(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )

    features = map_slices(
        lambda texts: list(extract_text_features(texts)),
        text_or_empty(),
        "array<double>",
    )
    labelled = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("statistics", features)
    )
    examples = (
        labelled.groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
    )
    examples = examples.sort_by("doc_id")
    feature_matrix = (
        pc.list_flatten(examples["statistics"])
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return boosting.fit(feature_matrix, examples["label"].to_numpy())


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add `score`, the probability that the text is high quality, to every row. Null text is scored as empty."""
    return documents.withColumn("score", _predict_score(model))


def filter_by_quality_score(
    documents: DataFrame, model: Forest, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    return unpack_row(
        pack_row(documents, score=_predict_score(model)).filter(
            F.col("score") >= threshold
        )
    )


def extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_NAMES` order."""
    compressor = zstandard.ZstdCompressor(level=1)
    return np.array(
        [
            _compute_features(text, compressor)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    )


def _predict_score(model: Forest) -> Column:
    return map_slices(
        lambda texts: model.probabilities(extract_text_features(texts)),
        text_or_empty(),
        "double",
    )


def _compute_features(text: bytes, compressor: zstandard.ZstdCompressor) -> list[float]:
    words = Counter(text.split())
    if not words:
        return [0.0] * len(FEATURE_NAMES)
    counts = np.fromiter(words.values(), float, len(words))
    lengths = np.fromiter(map(len, words), float, len(words))
    total_words = counts.sum()
    frequencies = counts / total_words
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    return [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_KIND_MATRIX
        / len(text),
        log1p(total_words),
        frequencies @ lengths,
        lengths.max(),
        frequencies @ (lengths <= 3),
        len(words) / total_words,
        frequencies.max(),
        -frequencies @ np.log2(frequencies),
        total_words / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
        len(compressor.compress(text)) / len(text),
    ]
