"""Source and sink for Zstandard-compressed web archives (WARC).

All I/O goes through Spark's built-in file writer and reader, so archives can live on any storage Spark supports and
task retries leave no duplicate output.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from examloom.frames import prepare_for_skewed_join
from examloom.llm.batches import SLICE_BYTES
from examloom.llm.documents import checkpoint, pack_row, unpack_row
from examloom.llm.warc_records import format_record, parse_record
from examloom.llm.zstd_frames import (
    ArchiveError,
    Frame,
    pack_archives,
    build_skippable_header,
    unpack_archive,
)
from examloom.session import run_concurrently
from examloom.sources.paths import SharedPath

ARCHIVE_SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, url string, refers_to string, "
    "fields map<string, string>, payload binary, payload_digest string, error string"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`) to archives in `output_dir`, which must not exist yet.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response record and the others as revisit records. Null ids sort first, ties go to the largest url, and duplicate
    rows are written as identical records. A null html becomes an empty payload, a missing url becomes `about:blank`,
    and invalid URI characters are percent-encoded. Other columns are ignored. `captured_at` defaults to now.
    """
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.struct("page_id", "url").alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = rows.join(checkpoint(duplicate_digests), "digest", "left").select(
        "page",
        "payload",
        F.when(F.col("original") != F.col("page"), F.col("original")).alias("original"),
    )

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iter = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for archive in pack_archives(
            (format_record(*row, captured_at) for row in row_iter), archive_bytes
        ):
            # The text writer copies the bytes as is and appends a newline, which becomes the skippable frame's content.
            yield pa.record_batch({"archive": [archive + build_skippable_header(1)]})

    archives = records.mapInArrow(compress, "archive binary").select(
        F.col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    _add_archive_suffix(pages.sparkSession, output_dir)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the `.warc.zst` files under `path` into one row per record, with its frame's `offset` and `length`.

    `fields` holds all header fields. `payload` is the record block without its HTTP header, or null for a revisit.
    `payload_digest` is the payload's base32 SHA-1, or the declared digest for a revisit. A frame that is corrupt or
    doesn't contain exactly one valid record yields a row with only its location and an `error`, and reading continues.

    Each task holds one compressed archive (limited to 2 GB by Spark) and a few megabytes of decoded records in memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for name, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for frame in unpack_archive(content.as_py(), max_record_bytes):
                rows.append(
                    {
                        "archive": name.as_py(),
                        "offset": frame.offset,
                        "length": frame.length,
                        **_parse_frame(frame),
                    }
                )
                buffered_bytes += frame.length + len(frame.content or frame.error or "")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    return files.select("path", "content").mapInArrow(decode, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns from the record that stores each record's payload.

    A non-revisit record is its own original. `original` is null for a revisit whose target is missing from `records`.
    """
    rows = pack_row(
        records,
        is_revisit=F.col("record_type").eqNullSafe("revisit"),
        original=F.struct(*columns),
        holder=F.when(F.col("record_type") == "revisit", F.col("refers_to")).otherwise(
            F.col("record_id")
        ),
    )
    non_revisits = rows.where("NOT is_revisit")
    originals = prepare_for_skewed_join(
        non_revisits.select("holder", "original").dropDuplicates(["holder"])
    )
    revisits = (
        rows.where("is_revisit").drop("original").join(originals, "holder", "left")
    )
    return unpack_row(non_revisits.unionByName(revisits), original=F.col("original"))


def _parse_frame(frame: Frame) -> dict:
    try:
        return {"error": frame.error} if frame.error else parse_record(frame.content)
    except ArchiveError as error:
        return {"error": str(error)}


def _add_archive_suffix(spark: SparkSession, output_dir: str) -> None:
    """Rename non-empty part files to the archive suffix. The writer's first task creates a file even with no rows."""

    def rename(part: SharedPath) -> None:
        if part.size():
            part.move_to(
                part.parent / (part.name.removesuffix(".txt") + ARCHIVE_SUFFIX)
            )

    run_concurrently(
        spark,
        [
            partial(rename, part)
            for part in SharedPath(spark, output_dir).glob("part-*.txt")
        ],
    )
