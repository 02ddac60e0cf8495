"""Tests for writing and reading WARC archives. The pages and the archive corruption are synthetic."""

import base64
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
import zstandard

from examloom.llm.queries import archive_pages
from examloom.llm.warc import read_archives, resolve_revisits, write_archives
from examloom.llm.warc_records import format_record, parse_record
from examloom.llm.zstd_frames import (
    DICTIONARY_MAGIC,
    FRAME_MAGIC,
    ArchiveError,
    pack_archives,
    build_skippable_header,
    unpack_archive,
)
from examloom.sources.small import create_local_df
from tests.llm.support import random_text
from tests.support.compare import assert_same_rows, rows_of, values

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def record(number, payload=None):
    page = {"page_id": number, "url": f"https://example.com/{number}"}
    return format_record(
        page,
        random_text(100, number).encode() if payload is None else payload,
        None,
        NOON,
    )


def expected_records(pages):
    """Yield the records expected after archiving the given pages and reading them back."""
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    for page_id, payload in payloads:
        original_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload
            ),
            key=lambda i: (i is not None, i),
        )
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if original_id == page_id else "revisit",
            "refers_to": None if original_id == page_id else original_id,
        }


def test_full_corpus_round_trips(spark, corpus_dir, stored):
    assert_same_rows(
        archive_pages(spark, corpus_dir),
        expected_records(values(stored("pages"), "page_id", "html")),
    )


@pytest.mark.parametrize("count", [0, 10])
def test_edge_case_pages_round_trip(spark, tmp_path, count):
    pages = [
        *[
            (1, None, None),
            (2, "", ""),
            (3, "https://example.com/ä b\r\nWARC-Type: x", "ä\r\n\r\nWARC/1.1\r\n\r\n"),
        ],
        *[
            (4, "u", "same"),
            (9, "u", "same"),
            (9, "u", "same"),
            (None, "u", "same"),
            (4, "u", "same"),
        ],
        *[(None, "u", "alone"), (7, "u", random_text(300_000, 1))],
    ][:count]
    pages_df = create_local_df(spark, pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload", "3 AS original"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        archive_pages(spark, str(tmp_path)),
        expected_records([(page[0], page[2]) for page in pages]),
    )


def test_archives_are_size_limited_and_readable_by_standard_zstd(spark, tmp_path):
    pages = [
        (page_id, f"https://example.com/{page_id}", random_text(200, page_id))
        for page_id in range(300)
    ]
    write_archives(
        create_local_df(spark, pages, PAGE_SCHEMA).coalesce(1),
        f"{tmp_path}/out",
        NOON,
        archive_bytes=80_000,
    )

    archives = [path.read_bytes() for path in sorted(tmp_path.glob("out/*.warc.zst"))]
    assert len(archives) > 2 and max(map(len, archives)) < 82_000
    assert archives[0].startswith(b"\x5d\x2a\x4d\x18")
    dictionary = zstandard.decompress(
        archives[0][8 : 8 + int.from_bytes(archives[0][4:8], "little")]
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    content = decompressor.stream_reader(
        io.BytesIO(archives[0]), read_across_frames=True
    ).read()

    records = rows_of(read_archives(spark, f"{tmp_path}/out"))
    assert values(records, "url", "payload") == sorted(
        (url, html.encode()) for _, url, html in pages
    )
    first_archive_records = [
        row for row in records if row["archive"] == min(values(records, "archive"))
    ]
    frames = [
        archives[0][row["offset"] : row["offset"] + row["length"]]
        for row in first_archive_records
    ]
    assert b"".join(map(decompressor.decompress, frames)) == content
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frames[0])


def test_small_payloads_are_not_deduplicated_and_orphaned_revisits_stay_unresolved(
    spark, tmp_path
):
    pages = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "large"), (4, "d", "large")]
    write_archives(
        create_local_df(spark, pages, PAGE_SCHEMA),
        f"{tmp_path}/out",
        NOON,
        min_revisit_bytes=5,
    )
    records_df = read_archives(spark, f"{tmp_path}/out")
    resolved_df = resolve_revisits(records_df, "url", "payload").select(
        "url", "record_type", "original.payload"
    )
    assert values(resolved_df, "url", "record_type", "payload") == [
        *[("a", "response", b"tiny"), ("b", "response", b"tiny")],
        *[("c", "revisit", b"large"), ("d", "response", b"large")],
    ]
    assert values(
        resolve_revisits(records_df.filter("url = 'c'"), "url"), "original"
    ) == [None]


def test_reader_continues_after_corrupt_frame(spark, tmp_path):
    (archive,) = pack_archives(map(record, range(40)), 1 << 20)
    frames = list(unpack_archive(archive, 1 << 20))
    corrupt_archive = bytearray(archive[:-5])
    corrupt_archive[frames[7].offset + frames[7].length - 1] ^= 0xFF
    (tmp_path / "damaged.warc.zst").write_bytes(corrupt_archive)

    rows = rows_of(read_archives(spark, str(tmp_path)))
    assert [row["offset"] for row in rows] == [frame.offset for frame in frames]
    errors = {index: row["error"] for index, row in enumerate(rows) if row["error"]}
    assert (
        errors.keys() == {7, 39}
        and "checksum" in errors[7]
        and errors[39] == "the archive ends inside a frame"
    )


def test_reads_third_party_archives():
    random_bytes = random.Random(1).randbytes(200_000)
    records = [
        record(1, random_bytes + FRAME_MAGIC + random_bytes[::-1]),
        record(2, b"a" * 400_000),
        record(3),
    ]
    dictionary = zstandard.train_dictionary(
        2000, [record(page_id) for page_id in range(50)]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    header = (
        build_skippable_header(len(dictionary), DICTIONARY_MAGIC)
        + dictionary.as_bytes()
    )
    archive = header + (build_skippable_header(3) + b"...").join(
        map(compressor.compress, records)
    )

    assert [frame.content for frame in unpack_archive(archive, 1 << 20)] == records
    assert [
        frame.content for frame in unpack_archive(archive, 5000) if not frame.error
    ] == records[2:]
    assert all(frame.error for frame in unpack_archive(archive[len(header) :], 1 << 20))
    folded_header_record = parse_record(
        record(3)
        .replace(b"msgtype=", b"\r\n\tmsgtype=")
        .replace(b"WARC-Type", b"warc-TYPE")
    )
    assert folded_header_record["payload"] == random_text(100, 3).encode()


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.1", b"WARC/9.9", "known version"),
        (b"WARC-Record-ID", b"X-Record-ID", "lacks warc-record-id"),
        (b"WARC-Type: ", b"WARC Type ", "named field"),
        (b"2024-01-01T", b"yesterday ", "UTC time"),
        (b"example", b"\xff", "UTF-8"),
        (b"body", b"bodies", "the block has"),
        (b"body", b"BODY", "warc-block-digest"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "warc-payload-digest"),
        (b"body\r\n\r\n", b"body\r\n", "two line breaks"),
    ],
)
def test_invalid_records_raise_descriptive_errors(old, new, reason):
    with pytest.raises(ArchiveError, match=reason):
        parse_record(record(1, b"body").replace(old, new))
