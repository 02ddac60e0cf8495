"""Turn raw documents into token ids: quality filtering, near-duplicate and span removal, source mixing, tokenization.

Each stage takes the session, the previous stage's output, and the source directory. All but the last preserve the
input columns. Null text is treated as empty, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.llm.byte_pairs import BytePairVocabulary
from examloom.llm.documents import (
    checkpoint,
    pack_row,
    text_or_empty,
    unpack_row,
    get_vocabulary_path,
)
from examloom.llm.encoding import decode_tokens, encode_documents
from examloom.llm.jaccard import drop_near_duplicates
from examloom.llm.mixing import assign_round_robin_weights, mix_sources, explode_copies
from examloom.llm.quality import filter_by_quality_score
from examloom.llm.queries import (
    BYTE_BPE_RANKS_FILE,
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    read_table,
    fit_on_training_split,
)
from examloom.llm.substrings import remove_duplicate_spans
from examloom.sources.scratch import new_scratch_folder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in `sf_dir`. Keep all if there are no labels."""
    return filter_by_quality_score(
        docs, fit_on_training_split(docs, sf_dir), QUALITY_THRESHOLD
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact copies, near duplicates and repeated rows, keeping the smallest id per cluster (nulls last)."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and spans, update `n_chars`, and drop documents that become empty as a result."""
    packed = pack_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    cleaned = remove_duplicate_spans(
        packed.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    is_modified = F.col("removed_words") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    return unpack_row(
        cleaned.filter(~is_modified | (F.col("text") != "")),
        text=F.col("text"),
        n_chars=n_chars,
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source's word share matches its weight. Copies keep their ids."""
    packed = pack_row(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    mixed = mix_sources(packed, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return unpack_row(explode_copies(mixed.select("row", "copies")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text of every row, including duplicates, with `token_ids` and flag whether they round-trip.

    The ids are checkpointed before decoding, so a task never needs an encoding and a decoding worker at once.
    """
    vocabulary = BytePairVocabulary.load(get_vocabulary_path(BYTE_BPE_RANKS_FILE))
    hashed = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    encoded = checkpoint(encode_documents(hashed, vocabulary).drop("text"))
    return encoded.withColumn(
        "decoded", decode_tokens(F.col("token_ids"), vocabulary)
    ).select(
        *("doc_id", "lang", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_to_weights),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each stage's output is written to the shared directory under its name and read back. Its scratch files are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = str(new_scratch_folder(spark, name))
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
