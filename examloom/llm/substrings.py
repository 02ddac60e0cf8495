"""Hash-based substring deduplication across a corpus.

Lines or paragraphs are normalised, hashed and grouped by digest across the corpus. The earliest ranked occurrence of
each is kept and the rest are removed.

A passage pasted into the middle of a line changes that line's digest, so every sliding window of `passage_words` words
is also a deduplication unit. Nearly all windows are unique and can be pruned without shuffling them: equal passages
have the same anchor (or minimizer), the minimum hash of their shorter n-grams, and about twenty adjacent passages share
one anchor. Only passages whose anchor occurs more than once are hashed and grouped.

In this module, a span is a range of word indices. Character offsets are computed only when spans are removed.
"""

import re
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from examloom.llm.batches import flat_map, map_slices
from examloom.llm.documents import (
    WORD_PATTERN,
    checkpoint,
    document_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from examloom.llm.hashing import (
    hash_ngrams,
    normalize_text,
    reduce_sliding_windows,
    hash_words,
)

_SEPARATOR_PATTERNS = {
    "line": re.compile(rb"\n"),
    "paragraph": re.compile(rb"\n[^\S\n]*\n"),
}
_OCCURRENCE_SCHEMA = "digest long, start int, end int"
_OFFSETS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class DedupUnits:
    """The units of text to deduplicate. Comparison ignores case and the type and amount of whitespace.

    Each line or paragraph, and each full text, is a unit if it has at least `min_words` words (by default, if it isn't
    blank). If `passage_words` is None, duplicates that start or end inside a unit are kept.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 1
    passage_words: int | None = 50

    def scan(self, text: pa.StringScalar) -> list[np.ndarray]:
        """Return the digest and span of each unit, then of each anchor. An anchor spans its passages' start indices."""
        parts = [
            part.split()
            for part in _SEPARATOR_PATTERNS[self.kind].split(
                normalize_text(text.as_py())
            )
        ]
        words = hash_words(list(chain.from_iterable(parts)))
        spans = {*pairwise(accumulate(map(len, parts), initial=0)), (0, len(words))}
        min_length = max(1, min(self.min_words, self.passage_words or self.min_words))
        units = [
            (xxh3_64_intdigest(words[start:end]), start, end)
            for start, end in spans
            if end - start >= min_length
        ]
        occurrences = np.hstack(
            [
                np.array(units, np.uint64).reshape(-1, 3).view(np.int64).T,
                self._anchors(words),
            ]
        )
        return [*occurrences, np.arange(occurrences.shape[1]) >= len(units)]

    def passages(
        self, text: pa.StringScalar, candidates: pa.ListScalar, excluded: pa.ListScalar
    ) -> list[np.ndarray]:
        """Return the digest and span of each passage that starts in a candidate span but not in an excluded one."""
        digests = hash_ngrams(
            hash_words(normalize_text(text.as_py()).split()), self.passage_words
        ).view(np.int64)
        starts = np.flatnonzero(
            _build_coverage_mask(candidates, len(digests))
            & ~_build_coverage_mask(excluded, len(digests))
        )
        return [digests[starts], starts, starts + self.passage_words]

    def _anchors(self, words: np.ndarray) -> np.ndarray:
        if self.passage_words is None or len(words) < self.passage_words:
            return np.empty((3, 0), np.int64)
        anchor_words = max(1, self.passage_words // 3)
        anchors = reduce_sliding_windows(
            hash_ngrams(words, anchor_words),
            self.passage_words - anchor_words + 1,
            np.minimum,
        )
        boundaries = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        return np.array(
            [anchors[boundaries[:-1]].view(np.int64), boundaries[:-1], boundaries[1:]]
        )


def remove_duplicate_spans(
    documents: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Remove all but the earliest occurrence of each unit from `text`, and add `removed` and `removed_words`.

    Occurrences are ordered by `rank`, then `doc_id` (nulls last), then position. Duplicates within a document are also
    removed, unless they overlap the earliest occurrence. `removed` lists the removed ranges as zero-based `start` and
    `end` code point offsets into the original text. Each range includes the adjacent whitespace on the side with fewer
    line breaks.

    Returns one row per input row. Text with no duplicates, including null, is unchanged; fully duplicated text becomes
    empty. Duplicate rows count as one document and get the same result. Digests are 64-bit, so among a trillion units,
    about one in twenty million has a hash collision.
    """
    key = document_key(rank)
    texts = documents.select(key.alias("document"), text_or_empty().alias("text"))
    scanned = checkpoint(
        flat_map(
            texts,
            units.scan,
            f"{_OCCURRENCE_SCHEMA}, is_anchor boolean",
            keep=["document"],
        )
    )
    duplicates = checkpoint(
        _find_duplicate_occurrences(scanned.filter("NOT is_anchor"))
    )
    if units.passage_words is not None:
        passages = _find_candidate_passages(
            texts, scanned.filter("is_anchor"), duplicates, units
        )
        duplicates = duplicates.unionByName(
            _find_duplicate_occurrences(checkpoint(passages))
        )
    spans = checkpoint(_collect_spans_by_document(duplicates, "spans"))

    removal_result = map_slices(
        lambda rows: [
            _remove_spans(text.as_py(), spans) if spans.is_valid else None
            for text, spans in zip(*rows.flatten())
        ],
        F.struct(F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"),
        f"struct<text: string, removed: {_OFFSETS_TYPE}, words: long>",
    )
    return unpack_row(
        pack_row(documents, document=key)
        .join(spans, "document", "left")
        .withColumn("cut", removal_result),
        text=F.coalesce("cut.text", "row.text"),
        removed=F.coalesce("cut.removed", F.array().cast(_OFFSETS_TYPE)),
        removed_words=F.zeroifnull("cut.words"),
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return `document`, `start` and `end` for each occurrence after the earliest one with the same digest."""
    earliest = F.min(F.struct("document", "start", "end")).alias("earliest")
    repeated = (
        occurrences.groupBy("digest")
        .agg(earliest, F.count("*").alias("times"))
        .filter("times > 1")
    )
    is_later = (F.col("document") != F.col("earliest.document")) | (
        F.col("start") >= F.col("earliest.end")
    )
    return (
        occurrences.join(checkpoint(repeated), "digest")
        .filter(is_later)
        .select("document", "start", "end")
    )


def _find_candidate_passages(
    texts: DataFrame, anchors: DataFrame, duplicates: DataFrame, units: DedupUnits
) -> DataFrame:
    """Return passages that may be duplicated, skipping those already handled by unit-level deduplication.

    A passage is skipped if it is inside a duplicate unit, or if its anchor occurs at only one position in one distinct
    text.
    """
    location = F.xxhash64("document.content", "start")
    # An anchor that remains the minimum for more than one passage length must recur within its own span.
    is_repeated = (F.min(location) != F.max(location)) | F.bool_or(
        F.col("end") - F.col("start") > units.passage_words
    )
    repeated = (
        anchors.groupBy("digest")
        .agg(is_repeated.alias("recurs"))
        .filter("recurs")
        .select("digest")
    )
    candidates = _collect_spans_by_document(
        anchors.join(checkpoint(repeated), "digest", "left_semi"), "suspect"
    )
    excluded = duplicates.withColumn(
        "end", F.col("end") - units.passage_words + 1
    ).filter("start < end")
    spans = checkpoint(
        candidates.join(
            _collect_spans_by_document(excluded, "settled"), "document", "left"
        )
    )
    return flat_map(
        texts.join(spans, "document"),
        units.passages,
        _OCCURRENCE_SCHEMA,
        keep=["document"],
    )


def _collect_spans_by_document(spans: DataFrame, output_column: str) -> DataFrame:
    """Collect each document's distinct spans into an array. Its size is bounded by a few spans per word."""
    return spans.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias(output_column)
    )


def _build_coverage_mask(spans: pa.ListScalar, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking the positions covered by any span."""
    if not spans.is_valid:
        return np.zeros(length, bool)
    n_starts, n_ends = (
        np.bincount(bounds.to_numpy(), minlength=length + 1)
        for bounds in spans.values.flatten()
    )
    return np.cumsum(n_starts - n_ends)[:length] > 0


def _remove_spans(
    text: str, spans: pa.ListScalar
) -> tuple[str, list[tuple[int, int]], int]:
    """Remove the words in `spans`, returning the remaining text, the removed offsets and the removed word count."""
    # The whitespace before word i lies between offsets 2i and 2i + 1.
    offsets = list(accumulate(map(len, re.split(f"({WORD_PATTERN})", text)), initial=0))
    n_words = len(offsets) // 2 - 1
    mask = _build_coverage_mask(spans, n_words)
    removed = []
    for start_word, end_word in (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        gap_before = offsets[2 * start_word : 2 * start_word + 2]
        gap_after = offsets[2 * end_word : 2 * end_word + 2]
        if start_word == 0 or end_word == n_words:
            removed.append((gap_before[0], gap_after[1]))
        elif text.count("\n", *gap_before) >= text.count("\n", *gap_after):
            removed.append((gap_before[1], gap_after[1]))
        else:
            removed.append((gap_before[0], gap_after[0]))
    keep_bounds = [0, *chain.from_iterable(removed), len(text)]
    return (
        "".join(
            text[start:end] for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
        ),
        removed,
        int(mask.sum()),
    )
