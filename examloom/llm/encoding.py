"""Byte-level BPE encoding and decoding, with long documents encoded in overlapping chunks.

Each text is split into overlapping chunks that are pre-tokenized independently, in any task. A chunk that starts
mid-word initially yields incorrect pre-tokens, but the split pattern has no lookbehind: once two scans share a
boundary, they agree from there on. That shared boundary is the split point (`seam`) of the two chunks. The pieces
between split points are encoded in parallel and their ids concatenated, which exactly matches encoding the full text.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examloom.frames import prepare_for_skewed_join
from examloom.llm.batches import map_slices
from examloom.llm.byte_pairs import BytePairVocabulary, PreTokenizer
from examloom.llm.documents import pack_row, text_or_empty, unpack_row

# A misaligned scan can mistake up to this many characters for a contraction, such as 'll.
_MAX_CONTRACTION_CHARS = 3


def encode_documents(
    documents: DataFrame,
    vocabulary: BytePairVocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Add a `token_ids` column with the encoding of the full `text`, without special tokens.

    Returns one row per input row, including duplicates and null ids. Null or empty text yields no token ids. Texts
    that fit in one chunk are encoded without a shuffle. Longer texts are deduplicated and encoded once.
    """
    if not _MAX_CONTRACTION_CHARS < overlap <= chunk_chars:
        raise ValueError(
            f"the overlap must be above {_MAX_CONTRACTION_CHARS} and at most the length of a chunk"
        )
    token_ids = map_slices(
        lambda batch: vocabulary.encode(batch.to_pylist()), F.col("text"), "array<int>"
    )
    rows = pack_row(documents, text=text_or_empty())
    needs_chunking = F.octet_length("text") > chunk_chars
    long_rows = rows.filter(needs_chunking).withColumn("digest", F.sha2("text", 256))

    pieces = stitch_chunks(
        split_into_chunks(long_rows, chunk_chars, overlap),
        vocabulary.pre_tokenize,
        chunk_chars,
        overlap,
    )
    concatenated_ids = F.flatten(_collect_ordered("piece", "ids")).alias("ids")
    ids_by_digest = (
        pieces.withColumn("ids", token_ids).groupBy("digest").agg(concatenated_ids)
    )
    encoded_long_rows = long_rows.join(
        prepare_for_skewed_join(ids_by_digest), "digest"
    ).select("row", "ids")
    encoded_short_rows = rows.filter(~needs_chunking).select(
        "row", token_ids.alias("ids")
    )
    return unpack_row(
        encoded_short_rows.unionByName(encoded_long_rows), token_ids=F.col("ids")
    )


def decode_tokens(ids: Column, vocabulary: BytePairVocabulary) -> Column:
    """Decode token ids to raw bytes, which may end mid-character. Returns null for null input or an unknown id."""
    return map_slices(vocabulary.decode, ids, "binary")


def split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts keyed by `digest` into one row per `chunk` index, whose `text` overlaps the next chunk."""
    # Extract all chunks in one pass; `substring` would rescan from the start of the text for each chunk.
    chunks = F.regexp_extract_all(
        "text", F.lit(f"(?s)(?=(.{{1,{chunk_chars + overlap}}}+)).{{1,{chunk_chars}}}+")
    )
    return texts.select(
        "digest", F.posexplode(chunks).alias("chunk", "text")
    ).dropDuplicates(["digest", "chunk"])


def stitch_chunks(
    chunks: DataFrame, pre_tokenize: PreTokenizer, chunk_chars: int, overlap: int
) -> DataFrame:
    """Trim chunks at their split points and return one row per `piece`. Chunks with no shared boundary are merged."""
    boundaries = map_slices(
        lambda batch: [
            _find_overlap_boundaries(text, pre_tokenize, chunk_chars, overlap)
            for text in batch.to_pylist()
        ],
        F.col("text"),
        "struct<head: array<int>, tail: array<int>>",
    )
    chunk_window = Window.partitionBy("digest").orderBy("chunk")
    split_points = (
        chunks.select("digest", "chunk", boundaries.alias("scan"))
        .withColumn(
            "seam",
            F.array_min(
                F.array_intersect("scan.head", F.lag("scan.tail").over(chunk_window))
            ),
        )
        .select(
            "digest",
            "chunk",
            F.count("seam").over(chunk_window).alias("piece"),
            F.zeroifnull("seam").alias("start"),
            (
                chunk_chars + F.coalesce(F.lead("seam").over(chunk_window), F.lit(0))
            ).alias("stop"),
        )
    )
    trimmed_text = F.substring(
        "text", F.col("start") + 1, F.col("stop") - F.col("start")
    )
    trimmed_chunks = chunks.join(split_points, ["digest", "chunk"]).withColumn(
        "text", trimmed_text
    )
    return trimmed_chunks.groupBy("digest", "piece").agg(
        F.array_join(_collect_ordered("chunk", "text"), "").alias("text")
    )


def _find_overlap_boundaries(
    chunk: str, pre_tokenize: PreTokenizer, chunk_chars: int, overlap: int
) -> tuple[list[int], list[int]]:
    """Return candidate split points in the chunk's leading and trailing overlaps, as offsets into each overlap.

    The last two pre-tokens are excluded because truncation may have changed where they end. Whitespace is split
    based on what follows it, so an independently encoded piece must not end in whitespace.
    """
    offsets = list(accumulate(map(len, pre_tokenize(chunk)), initial=0))
    tail_offsets = offsets[bisect_left(offsets, chunk_chars) : -2]
    return offsets[: bisect_right(offsets, overlap)], [
        end - chunk_chars for end in tail_offsets if not chunk[end - 1].isspace()
    ]


def _collect_ordered(order_col: str, value_col: str) -> Column:
    """Collect the parts of one text into an ordered array, whose size is bounded by that text or its token ids."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
