"""Document quality rules based on the fertility of public tokenizers.

Tokenizer vocabularies are trained on ordinary prose. Markup, all-caps text and mojibake split into short tokens or raw
bytes, and spam has low token diversity. Typical values vary by language, so each document is compared with the median
for its language and script.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from examloom.llm.batches import (
    LARGE_SLICE_BYTES,
    to_numpy_views,
    expand_pieces,
    map_slices,
    dictionary_encode_pieces,
)
from examloom.llm.byte_pairs import BytePairVocabulary
from examloom.llm.documents import checkpoint, text_or_empty

SYMBOLS = b"#*$%&|<>"
# Unicode scripts to detect; letters from any other script count as "Other".
SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Armenian",
        "Georgian",
        "Arabic",
        "Hebrew",
        "Ethiopic",
    ),
    *(
        "Devanagari",
        "Bengali",
        "Tamil",
        "Telugu",
        "Thai",
        "Han",
        "Hiragana",
        "Katakana",
        "Hangul",
    ),
)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")

# Entropy grows with text length up to about this many tokens, then plateaus.
_ENTROPY_SATURATION_TOKENS = 256


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the two base rules and for the tolerance bands around peer group medians.

    A peer group is the documents with the same language and script that pass the base rules. If it has fewer than
    `min_peers` documents, grouping falls back to script alone. If that group is also too small, no band applies.

    A band's half-width is `spreads` times the distance from the median to the nearer quartile, so one-sided outliers
    can't widen it. The minimum half-width is `min_ratio` of the median, or `min_fallback_excess` for fallback share.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 4.5
    min_ratio: float = 0.1
    min_fallback_excess: float = 0.1
    min_peers: int = 20


class WordTokenizer:
    """Tokenizer that encodes individual words with a public vocabulary, as if each were preceded by a space.

    Loads a SentencePiece `.model` or a byte-level rank file. Fallback tokens are the byte pieces of a SentencePiece
    model, or the tokens of a rank file that aren't valid UTF-8 on their own.
    """

    def __init__(self, path: str | Path) -> None:
        if Path(path).suffix == ".model":
            self._vocabulary = SentencePieceProcessor(model_file=str(path))
            self.is_fallback = np.array(
                [
                    self._vocabulary.is_byte(token_id)
                    for token_id in range(len(self._vocabulary))
                ]
            )
        else:
            self._vocabulary = BytePairVocabulary.load(path)
            tokens = self._vocabulary.tokens.fill_null(b"").to_pylist()
            self.is_fallback = np.array(
                [token.decode(errors="ignore").encode() != token for token in tokens]
            )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word."""
        if isinstance(self._vocabulary, SentencePieceProcessor):
            return pa.array(
                self._vocabulary.encode(words, num_threads=1), pa.list_(pa.int32())
            )
        return self._vocabulary.encode(" " + word for word in words)


def apply_quality_rules(
    documents: DataFrame,
    tokenizers: Sequence[WordTokenizer],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics over each full text and evaluate the quality rules.

    Reads `doc_id`, `lang` and `text`, ignoring other columns. Returns one row per input row, with:

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
      earlier line) and `n_repeat_words` (words in trigrams that occur more than once in the text).
    - `script`: the most common script among the letters, or null if there are none.
    - `chars_per_token`, `fallback_share` and `token_entropy`: averaged over the tokenizers, or null if there are no
      words. Entropy is normalized by the maximum entropy for the token count, with the count capped at 256.
    - `base_failed`, `kept` and `reason` (the first rule that failed).

    Null or empty text has zero counts and fails the base rules. Rows with a null language use the bands for their
    script. Duplicate rows all count towards the medians. Band limits are inclusive.
    """
    script_table = _build_script_table()
    schema_fields = [
        *(f"{name}: long" for name in COUNT_COLUMNS),
        "script: string",
        *(f"{name}: double" for name in METRIC_COLUMNS),
    ]
    metrics = map_slices(
        lambda batch: _compute_text_metrics(
            batch.to_pylist(), tokenizers, script_table
        ),
        text_or_empty(),
        f"struct<{', '.join(schema_fields)}>",
        LARGE_SLICE_BYTES,
    )
    is_short = F.col("n_words") < thresholds.min_words
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    rows = documents.select("doc_id", "lang", metrics.alias("measured")).select(
        "doc_id", "lang", "measured.*"
    )
    rows = checkpoint(rows.withColumn("base_failed", is_short | is_repetitive))

    with_bands = (
        rows.join(
            _compute_group_bands(rows, thresholds, "of_language", "lang", "script"),
            ["lang", "script"],
            "left",
        )
        .join(
            _compute_group_bands(rows, thresholds, "of_script", "script"),
            "script",
            "left",
        )
        .withColumn("band", F.coalesce("of_language", "of_script"))
    )
    reason = (
        F.when(is_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(
            F.col("fallback_share") > F.col("band.fallback_share.high"), "byte_fallback"
        )
        .when(
            F.col("chars_per_token") < F.col("band.chars_per_token.low"), "short_tokens"
        )
        .when(
            F.col("chars_per_token") > F.col("band.chars_per_token.high"), "long_tokens"
        )
        .when(F.col("token_entropy") < F.col("band.token_entropy.low"), "low_entropy")
    )
    return with_bands.select(
        *rows.columns, reason.isNull().alias("kept"), reason.alias("reason")
    )


def _compute_group_bands(
    rows: DataFrame, thresholds: QualityThresholds, output_col: str, *group_keys: str
) -> DataFrame:
    """Compute the `low` and `high` limits of each metric's band for every group with enough peers."""

    def build_band(metric: str) -> Column:
        # Quartiles are exact. Rounding limits the aggregation state to a few thousand counters for any group size.
        quartiles = F.percentile(F.round(metric, 3), [0.25, 0.5, 0.75])
        q1, median, q3 = (quartiles[i] for i in range(3))
        min_half_width = (
            F.lit(thresholds.min_fallback_excess)
            if metric == "fallback_share"
            else median * thresholds.min_ratio
        )
        half_width = F.greatest(
            min_half_width, thresholds.spreads * F.least(median - q1, q3 - median)
        )
        return F.struct(
            (median - half_width).alias("low"), (median + half_width).alias("high")
        ).alias(metric)

    peer_groups = rows.filter("NOT base_failed").groupBy(*group_keys)
    group_bands = peer_groups.agg(
        F.struct(*map(build_band, METRIC_COLUMNS)).alias(output_col),
        F.count("*").alias("peers"),
    )
    return checkpoint(
        group_bands.filter(F.col("peers") >= thresholds.min_peers).drop("peers")
    )


def _compute_text_metrics(
    texts: list[str], tokenizers: Sequence[WordTokenizer], script_table: np.ndarray
) -> list[tuple]:
    """Return the counts, script and metrics for each text. Each distinct word is tokenized once."""
    unique_words, word_ids = dictionary_encode_pieces(
        text.encode().split() for text in texts
    )
    unique_words = [word.decode() for word in unique_words]
    word_lengths = np.fromiter(map(len, unique_words), np.int64)
    tokenized = [
        to_numpy_views(expand_pieces(word_ids, tokenizer.encode(unique_words)))
        for tokenizer in tokenizers
    ]

    rows = []
    for text, words, *token_ids in zip(texts, to_numpy_views(word_ids), *tokenized):
        text_bytes, n_chars = text.encode(), int(word_lengths[words].sum())
        lines = [line for line in text_bytes.split(b"\n") if line.strip()]
        n_symbols = len(text_bytes) - len(text_bytes.translate(None, SYMBOLS))
        tokenizer_metrics = [
            _compute_fertility(ids, n_chars, tokenizer.is_fallback)
            for ids, tokenizer in zip(token_ids, tokenizers)
            if len(ids)
        ]
        mean_metrics = [
            sum(values) / len(tokenizer_metrics) for values in zip(*tokenizer_metrics)
        ] or [None] * len(METRIC_COLUMNS)
        counts = (
            len(words),
            n_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            _count_repeated_words(words),
        )
        rows.append((*counts, _detect_script(text, script_table), *mean_metrics))
    return rows


def _compute_fertility(
    ids: np.ndarray, n_chars: int, is_fallback: np.ndarray
) -> tuple[float, float, float]:
    unique_ids, counts = np.unique(ids, return_counts=True)
    frequencies = counts / len(ids)
    max_entropy = np.log2(min(max(len(ids), 2), _ENTROPY_SATURATION_TOKENS))
    return (
        n_chars / len(ids),
        frequencies @ is_fallback[unique_ids],
        abs(frequencies @ np.log2(frequencies)) / max_entropy,
    )


def _count_repeated_words(word_ids: np.ndarray) -> int:
    if len(word_ids) < 4:
        return 0
    _, bigram_ids = np.unique(
        word_ids[:-2].astype(np.int64) << 32 | word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids, counts = np.unique(
        bigram_ids << 32 | word_ids[2:], return_inverse=True, return_counts=True
    )
    return np.count_nonzero(np.convolve(counts[trigram_ids] > 1, [1, 1, 1]))


def _detect_script(text: str, script_table: np.ndarray) -> str | None:
    letter_counts = np.bincount(
        script_table.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        )
    )[1:]
    return (*SCRIPTS, "Other")[letter_counts.argmax()] if len(letter_counts) else None


def _build_script_table() -> np.ndarray:
    """Map code points in the four Unicode planes that contain letters to a 1-based script index (0 for non-letters)."""
    characters = "".join(map(chr, range(0x40000)))
    table = np.zeros(len(characters), np.uint8)
    pattern = "|".join(
        [*(rf"([\p{{L}}&&\p{{Script={script}}}]+)" for script in SCRIPTS), r"(\p{L})"]
    )
    for match in regex.finditer(pattern, characters, regex.VERSION1):
        table[match.start() : match.end()] = match.lastindex
    return table
