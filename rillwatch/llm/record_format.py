"""Length-delimited record format for token ids. All numbers are little-endian.

    frame    uint64 length | uint32 length checksum | payload | uint32 payload checksum
    payload  int64 doc_id | uint8 has-doc_id flag | uint8 bytes per id | unsigned token ids

Checksums are masked (rotated and offset) CRC-32s. Masking keeps them reliable for data that itself
contains checksums, and distinguishes a run of zero bytes from an empty record.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

LENGTH_FORMAT = "<Q"
HEADER_FORMAT = "<QI"
FOOTER_FORMAT = "<I"
PREFIX_FORMAT = "<q?B"
HEADER_BYTES, FOOTER_BYTES, PREFIX_BYTES = map(
    struct.calcsize, (HEADER_FORMAT, FOOTER_FORMAT, PREFIX_FORMAT)
)
CRC_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> int:
    """Return the CRC-32 of ``data``, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + CRC_MASK_DELTA) & 0xFFFFFFFF


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialise one document as a frame. ``token_ids`` must have a little-endian unsigned dtype."""
    payload = (
        struct.pack(PREFIX_FORMAT, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length_bytes = struct.pack(LENGTH_FORMAT, len(payload))
    header = struct.pack(HEADER_FORMAT, len(payload), masked_checksum(length_bytes))
    return header + payload + struct.pack(FOOTER_FORMAT, masked_checksum(payload))


def decode_record(frame: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a frame's length and checksums, and return its ``doc_id`` and token ids."""
    payload = frame[HEADER_BYTES:-FOOTER_BYTES]
    if len(frame) != HEADER_BYTES + _payload_length(frame) + FOOTER_BYTES:
        raise CorruptRecordError("a record does not have the length that it states")
    if struct.unpack(FOOTER_FORMAT, frame[-FOOTER_BYTES:])[0] != masked_checksum(
        payload
    ):
        raise CorruptRecordError("a record's content does not match its checksum")
    doc_id, has_id, bytes_per_id = struct.unpack_from(PREFIX_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=PREFIX_BYTES
    )


def scan_records(file: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Read all records in a file sequentially, without using the index."""
    while header := file.read(HEADER_BYTES):
        yield decode_record(header + file.read(_payload_length(header) + FOOTER_BYTES))


def _payload_length(frame: bytes) -> int:
    if len(frame) < HEADER_BYTES:
        raise CorruptRecordError("a record ends inside its header")
    length, checksum = struct.unpack_from(HEADER_FORMAT, frame)
    if checksum != masked_checksum(struct.pack(LENGTH_FORMAT, length)):
        raise CorruptRecordError("a record's length does not match its checksum")
    return length
