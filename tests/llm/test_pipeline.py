"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates, a shared passage and edge cases."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from examloom.llm.documents import checkpoint
from examloom.sources.small import create_local_df
from tests.llm.support import DOCUMENT_SCHEMA, random_text
from tests.support.compare import rows_of, values


def write_corpus(spark, output_dir, documents, low_quality_ids=()):
    rows = [
        (doc_id, text, None, (None, "a", "b")[i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(documents)
    ]
    conflicting_columns = {
        name: F.lit(7)
        for name in (
            "score",
            "size",
            "copies",
            "removed",
            "row",
            "document",
            "token_ids",
        )
    }
    create_local_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        conflicting_columns
    ).write.parquet(f"{output_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id not in low_quality_ids)) for doc_id, _ in documents]
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    passage = random_text(60, "passage")
    clean_docs = [
        *((doc_id, random_text(200, doc_id)) for doc_id in range(60)),
        (None, random_text(200, "no id")),
        (60, None),
    ]
    clean_docs += [
        (61, random_text(6000, "long")),
        (70, f"{random_text(100, 70)} {passage}"),
    ]
    low_quality_docs = [
        (doc_id, random_text(80, doc_id).upper().replace(" ", "!! "))
        for doc_id in range(100, 130)
    ]
    duplicate_docs = [
        (1, random_text(200, 1)),
        (80, random_text(200, 2)),
        (81, f"{random_text(200, 3)} and more"),
        (82, ""),
    ]
    overlapping_docs = [
        (71, f"{random_text(50, 71)} {passage} {random_text(50, 72)}"),
        (73, passage),
    ]
    stage_dfs = [
        write_corpus(
            spark,
            tmp_path,
            clean_docs + low_quality_docs + duplicate_docs + overlapping_docs,
            dict(low_quality_docs),
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduplicated, span_deduplicated, mixed, encoded = map(
        rows_of, stage_dfs
    )

    assert Counter(values(filtered, "doc_id", "text")) == Counter(
        clean_docs + duplicate_docs + overlapping_docs
    )
    assert Counter(values(deduplicated, "doc_id", "text")) == Counter(
        clean_docs + overlapping_docs
    )
    assert Counter(values(span_deduplicated, "doc_id", "text")) == Counter(
        [*clean_docs, (71, f"{random_text(50, 71)} {random_text(50, 72)}")]
    )
    assert all(row["n_chars"] == len(row["text"] or "") for row in span_deduplicated)

    def count_words(rows, source):
        return sum(
            len((row["text"] or "").split())
            for row in rows
            if source in (row["source"], "all")
        )

    assert all(row in span_deduplicated for row in mixed) and set(
        values(mixed, "score", "size", "removed", "row")
    ) == {(7, 7, 7, 7)}
    assert (
        abs(count_words(mixed, "a") - count_words(span_deduplicated, "all") * 5 / 8)
        <= 100
    )
    assert (
        abs(count_words(mixed, None) - count_words(span_deduplicated, "all") / 8) <= 100
    )
    assert values(encoded, "doc_id", "source") == values(mixed, "doc_id", "source")
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in encoded
    )


def test_removes_short_duplicate_line_from_all_but_first_document(spark, tmp_path):
    # The copyright notice is synthetic test data.
    documents = [
        (doc_id, f"{random_text(30, doc_id)}\nAll rights reserved.")
        for doc_id in range(20)
    ]
    deduplicated_df = corpus_pipeline.cut_repeats(
        spark, write_corpus(spark, tmp_path, documents), str(tmp_path)
    )
    expected = [
        documents[0],
        *((doc_id, random_text(30, doc_id)) for doc_id in range(1, 20)),
    ]
    assert sorted(values(deduplicated_df, "doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
