"""The `.warc.zst` container format: a dictionary in a leading skippable frame, followed by one frame per record.

Frames are specified in RFC 8878, and the container in the IIPC's "Zstandard Compression for WARC Files".
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import zstandard

# Magic numbers for compressed frames, the 16 skippable frame types, and the skippable frame holding the dictionary.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER_BYTES = 8
_RLE_BLOCK_TYPE = 1
_TRAINING_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class Frame(NamedTuple):
    """A byte range of an archive, with either its decompressed content or a decoding error."""

    offset: int
    length: int
    content: bytes | None
    error: str | None = None


def build_skippable_header(length: int, magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    """Build the header of a skippable frame with a payload of `length` bytes."""
    return struct.pack("<II", magic, length)


def pack_archives(records: Iterable[bytes], target_bytes: int) -> Iterator[bytes]:
    """Compress records into archives of about `target_bytes`, each with a dictionary trained on its first records."""
    records = iter(records)
    while samples := list(
        _take_up_to_size(records, min(_TRAINING_BYTES, target_bytes))
    ):
        dictionary = _train_dictionary(samples)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        frames = list(map(compressor.compress, samples))
        if dictionary is not None:
            compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
                dictionary.as_bytes()
            )
            frames.insert(
                0,
                build_skippable_header(len(compressed_dict), DICTIONARY_MAGIC)
                + compressed_dict,
            )
        yield b"".join(
            chain(
                frames,
                _take_up_to_size(
                    map(compressor.compress, records),
                    target_bytes - sum(map(len, frames)),
                ),
            )
        )


def unpack_archive(archive: bytes, max_record_bytes: int) -> Iterator[Frame]:
    """Decode an archive frame by frame. After a corrupt frame, resume at the next magic number."""
    view, offset = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(archive):
        try:
            magic, end = _scan_frame(view, offset)
            if magic not in SKIPPABLE_MAGICS:
                yield Frame(
                    offset,
                    end - offset,
                    _decompress(decompressor, view[offset:end], max_record_bytes),
                )
            elif magic == DICTIONARY_MAGIC:
                dictionary = archive[offset + _SKIPPABLE_HEADER_BYTES : end]
                if dictionary.startswith(FRAME_MAGIC):
                    dictionary = _decompress(
                        zstandard.ZstdDecompressor(), dictionary, max_record_bytes
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        except (ArchiveError, zstandard.ZstdError) as error:
            next_offset = archive.find(FRAME_MAGIC, offset + 1)
            end = len(archive) if next_offset < 0 else next_offset
            yield Frame(offset, end - offset, None, str(error))
        offset = end


def _scan_frame(view: memoryview, offset: int) -> tuple[int, int]:
    """Return the magic number and end offset of the frame at `offset`, reading only frame and block headers."""

    def read_uint(position: int, size: int) -> int:
        if position + size > len(view):
            raise ArchiveError("the archive ends inside a frame")
        return int.from_bytes(view[position : position + size], "little")

    magic = read_uint(offset, 4)
    if magic in SKIPPABLE_MAGICS:
        end = offset + _SKIPPABLE_HEADER_BYTES + read_uint(offset + 4, 4)
    elif view[offset : offset + 4] == FRAME_MAGIC:
        end = offset + zstandard.frame_header_size(view[offset:])
        is_last = False
        while not is_last:
            header = read_uint(end, 3)
            is_last = header & 1
            block_type = header >> 1 & 3
            block_size = header >> 3
            end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
        end += 4 * zstandard.get_frame_parameters(view[offset:]).has_checksum
    else:
        raise ArchiveError("no Zstandard frame starts here")
    if end > len(view):
        raise ArchiveError("the archive ends inside a frame")
    return magic, end


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes | memoryview, max_bytes: int
) -> bytes:
    content = b"".join(
        _take_up_to_size(decompressor.read_to_iter(frame), max_bytes + 1)
    )
    if len(content) > max_bytes:
        raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    return content


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a dictionary 1/32 the total size of the samples. Returns None if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            sum(map(len, samples)) // 32, samples, k=256, d=8
        )
    except zstandard.ZstdError:
        return None


def _take_up_to_size(chunks: Iterator[bytes], remaining_bytes: int) -> Iterator[bytes]:
    """Yield chunks until their total size reaches or exceeds the given size, leaving the rest in the iterator."""
    while remaining_bytes > 0 and (chunk := next(chunks, None)) is not None:
        remaining_bytes -= len(chunk)
        yield chunk
