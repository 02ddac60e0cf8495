"""Tests comparing substring deduplication with a brute-force scan of every line and word n-gram."""

import random
import re
from itertools import accumulate, pairwise

from pyspark.sql import functions as F

from examloom.llm.documents import WORD_PATTERN
from examloom.llm.queries import documents_without_repeats
from examloom.llm.substrings import DedupUnits, remove_duplicate_spans
from tests.llm.support import random_text, create_documents_df
from tests.support.compare import rows_of, values


def expected_remaining_words(documents, units):
    first_occurrences = {}
    for doc_id, text in sorted(documents):
        lines = [re.findall(WORD_PATTERN, line) for line in (text or "").split("\n")]
        words = [word for line in lines for word in line]
        spans = {*pairwise(accumulate(map(len, lines), initial=0)), (0, len(words))}
        candidates = [
            ("unit", start, end)
            for start, end in sorted(spans)
            if end - start >= units.min_words
        ]
        candidates += [
            ("passage", end - units.passage_words, end)
            for end in range(units.passage_words, len(words) + 1)
        ]
        removed_positions = set()
        for kind, start, end in candidates:
            first_id, first_end = first_occurrences.setdefault(
                (kind, " ".join(words[start:end]).lower()), (doc_id, end)
            )
            if first_id != doc_id or start >= first_end:
                removed_positions.update(range(start, end))
        yield doc_id, [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(result_df, documents, units):
    original_texts = dict(documents)
    expected = dict(expected_remaining_words(documents, units))
    rows = rows_of(result_df)
    assert len(rows) == len(documents) and any(row["removed"] for row in rows)
    for row in rows:
        text = original_texts[row["doc_id"]]
        assert re.findall(WORD_PATTERN, row["text"] or "") == expected[row["doc_id"]]
        assert row["removed_words"] == len(re.findall(WORD_PATTERN, text or "")) - len(
            expected[row["doc_id"]]
        )
        for span in reversed(row["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]


def test_full_corpus_matches_brute_force(spark, corpus_dir, stored):
    documents = values(stored("documents"), "doc_id", "text")
    assert_matches_brute_force(
        documents_without_repeats(spark, corpus_dir), documents, DedupUnits()
    )


def test_repetitive_random_text_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choice("aAbİ") + rng.choice([" "] * 9 + ["\n", " \t"])
            for _ in range(80)
        )
        for _ in range(99)
    ]
    documents = list(enumerate([*texts, "x " * 40, "y z " * 30, "q " * 17, "r " * 18]))
    units = DedupUnits(min_words=5, passage_words=9)
    assert_matches_brute_force(
        remove_duplicate_spans(create_documents_df(spark, documents), units),
        documents,
        units,
    )


def test_keeps_short_boilerplate_lines_only_in_first_document(spark, tmp_path):
    # The heading and the copyright notice are synthetic test data.
    documents = [
        (
            i,
            f"Contents\n{random_text(8, i)}\n\n{random_text(8, 200 + i)}\nAll rights reserved.",
        )
        for i in range(200)
    ]
    create_documents_df(
        spark, [*documents, (200, " all  RIGHTS reserved.")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(
        values(
            documents_without_repeats(spark, str(tmp_path)),
            "doc_id",
            "text",
            "removed_words",
        )
    ) == [
        (*documents[0], 0),
        *(
            (i, f"{random_text(8, i)}\n\n{random_text(8, 200 + i)}", 4)
            for i in range(1, 200)
        ),
        (200, "", 3),
    ]


def test_removes_inline_duplicate_passages_of_at_least_fifty_words(spark):
    passage = random_text(50, "passage")
    short_passage = random_text(49, "shorter")
    documents = [
        (1, f"one {passage} two {short_passage} three"),
        (2, f"é😀 {passage}\nfour {short_passage} five"),
    ]
    assert values(
        remove_duplicate_spans(create_documents_df(spark, documents)),
        "doc_id",
        "text",
        "removed",
    ) == [
        (1, documents[0][1], []),
        (2, f"é😀\nfour {short_passage} five", [{"start": 2, "end": 3 + len(passage)}]),
    ]


def test_keeps_duplicate_paragraph_in_top_ranked_document(spark):
    documents_df = create_documents_df(
        spark,
        [
            (1, "first\n\nshared words\nhere\n \nlast"),
            (2, "Shared\nwords here\n\nmore"),
        ],
    )
    deduplicated_df = remove_duplicate_spans(
        documents_df,
        DedupUnits("paragraph", 3, None),
        rank=F.when(F.col("doc_id") == 2, 1),
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (1, "first\n\nlast"),
        (2, "Shared\nwords here\n\nmore"),
    ]


def test_handles_edge_case_documents(spark):
    line = random_text(20, "line")
    long_text = random_text(100_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (None, line),
        (4, f"a\n{line}"),
        (4, "b"),
    ]
    rows.append((5, f"{long_text} c {long_text}"))
    documents_df = create_documents_df(spark, rows).withColumns(
        {name: F.lit(7) for name in ("removed", "spans", "row", "cut")}
    )
    deduplicated_df = remove_duplicate_spans(documents_df)
    assert values(deduplicated_df, "doc_id", "text", "removed_words", "spans") == [
        *[
            (1, None, 0, 7),
            (2, "", 0, 7),
            (3, line, 0, 7),
            (3, line, 0, 7),
            (4, "a", 20, 7),
            (4, "b", 0, 7),
        ],
        *[(5, f"{long_text} c", 100_000, 7), (None, "", 20, 7)],
    ]
    assert rows_of(remove_duplicate_spans(documents_df.limit(0))) == []
