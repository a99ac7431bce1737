"""Locate ZIP members by reading only the central directory (PKWARE APPNOTE, sections 4.3 and 4.5.3)."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """A ZIP record's signature and the `struct` format of the fields after it. Unused fields are skipped."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(
                f"Damaged ZIP file: expected a record that starts with {self.signature!r}."
            )
        return struct.unpack_from(self.fields, data, offset + len(self.signature))


_EOCD = _RecordLayout(b"PK\x05\x06", "<8xIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<36xQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_TAG = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11


class ZipMember(NamedTuple):
    """A file in a ZIP archive. `size` is its compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. Its local header and directory entry may differ in length."""
        name_length, extra_length = _LOCAL_HEADER.parse(
            file.read_at(_LOCAL_HEADER.size, self.header_offset)
        )
        return self.header_offset + _LOCAL_HEADER.size + name_length + extra_length


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the central directory entries. Raise `ValueError` if the file is corrupt or encrypted."""
    directory = file.read_at(*_locate_central_directory(file))
    offset = 0
    while offset < len(directory):
        flags, method, size, uncompressed_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.parse(directory, offset)
        )
        name_offset = offset + _DIRECTORY_ENTRY.size
        extra_offset = name_offset + lengths[0]
        offset = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"The ZIP member {name} is encrypted.")
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset],
            directory[extra_offset : extra_offset + lengths[1]],
        )
        yield ZipMember(name, method, size, header_offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset. An EOCD record is valid only if its comment ends at EOF."""
    tail_length = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_length, file.size() - tail_length)
    eocd_offset = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    while (eocd_offset := tail.rfind(_EOCD.signature, 0, eocd_offset)) >= 0:
        size, offset, comment_length = _EOCD.parse(tail, eocd_offset)
        if eocd_offset + _EOCD.size + comment_length == len(tail):
            locator_offset = eocd_offset - _ZIP64_EOCD_LOCATOR.size
            if locator_offset >= 0 and tail.startswith(
                _ZIP64_EOCD_LOCATOR.signature, locator_offset
            ):
                return _ZIP64_EOCD.parse(
                    file.read_at(
                        _ZIP64_EOCD.size,
                        *_ZIP64_EOCD_LOCATOR.parse(tail, locator_offset),
                    )
                )
            return size, offset
    raise ValueError(
        "Not a ZIP file, or one that was cut short: it has no end of central directory."
    )


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the values from the ZIP64 extra field."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    offset = 0
    while overflow_count and offset + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, offset)
        if tag == _ZIP64_TAG:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, offset + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        offset += 4 + length
    return values
