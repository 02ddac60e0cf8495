"""Queries that run each operator with its production settings over a full table in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.llm.boosting import Forest
from examloom.llm.byte_pairs import BytePairVocabulary
from examloom.llm.documents import checkpoint, get_vocabulary_path, word_count
from examloom.llm.encoding import decode_tokens, encode_documents
from examloom.llm.fertility import (
    COUNT_COLUMNS,
    METRIC_COLUMNS,
    WordTokenizer,
    apply_quality_rules,
)
from examloom.llm.jaccard import jaccard_join
from examloom.llm.mixing import assign_round_robin_weights, mix_sources
from examloom.llm.nearest import quantize, top_k
from examloom.llm.quality import fit_quality_model, score_quality
from examloom.llm.substrings import remove_duplicate_spans
from examloom.llm.token_counts import UnigramModel, count_tokens
from examloom.llm.warc import read_archives, resolve_revisits, write_archives
from examloom.sources.scratch import new_scratch_folder

BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split used to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_on_training_split(documents: DataFrame, source_dir: str) -> Forest:
    """Fit the quality classifier on the labelled documents outside the holdout split."""
    return fit_quality_model(
        documents,
        read_table(documents.sparkSession, source_dir, "labels").filter(~is_held_out()),
    )


def encode_and_decode(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = BytePairVocabulary.load(
        get_vocabulary_path(BYTE_BPE_RANKS_FILE, tokenizer_dir)
    )
    encoded = encode_documents(
        read_table(spark, source_dir, "documents").select("doc_id", "text"), vocabulary
    )
    decoded = encoded.select(
        "doc_id",
        "token_ids",
        decode_tokens(F.col("token_ids"), vocabulary).alias("decoded"),
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files (in the shared scratch folder by default), read them back and list the records."""
    archive_dir = archive_dir or str(new_scratch_folder(spark, "archives"))
    write_archives(read_table(spark, source_dir, "pages"), archive_dir)
    corruption_error = F.raise_error(
        F.format_string("%s is damaged at byte %s: %s", "archive", "offset", "error")
    )
    page_id = F.when(
        F.col("error").isNull(), F.col("fields")["warc-page-id"]
    ).otherwise(corruption_error)
    index = read_archives(spark, archive_dir).select(
        page_id.cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to"),
    )
    return resolve_revisits(checkpoint(index), "page_id", "payload_bytes").select(
        *("page_id", "original.payload_bytes", "payload_digest", "record_type"),
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for every 100th id, quantized to steps of 1/1024."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on 5-word shingles."""
    return jaccard_join(read_table(spark, source_dir, "documents"))


def unigram_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens under a unigram model."""
    model = UnigramModel.load(
        get_vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(
        read_table(spark, source_dir, "documents").select("doc_id", "text"), model
    ).drop("text")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from each document and report the removed offsets."""
    return remove_duplicate_spans(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def fertility_verdicts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's counts, its fertility under two tokenizers, and whether it passes the quality rules."""
    tokenizers = [
        WordTokenizer(get_vocabulary_path(name, tokenizer_dir))
        for name in (SENTENCEPIECE_MODEL_FILE, BYTE_BPE_RANKS_FILE)
    ]
    results = apply_quality_rules(
        read_table(spark, source_dir, "documents"), tokenizers
    )
    return results.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "script",
        *METRIC_COLUMNS,
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a classifier fitted on the training split only."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, fit_on_training_split(documents, source_dir))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted source mix the same size as the corpus."""
    documents = read_table(spark, source_dir, "documents")
    doc_sizes = checkpoint(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    mixed = mix_sources(
        doc_sizes,
        assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        size=F.col("size"),
    )
    sampled_words = F.col("size") * F.col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "source",
    )
