"""The directory of a ZIP file, read from its end, with ZIP64 fields."""

from __future__ import annotations

import struct
from typing import NamedTuple

END, END64, LOCATOR64, ENTRY, LOCAL = (b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4")
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    method: int  # 0: stored
    size: int  # bytes in the archive
    header: int  # offset of the local header


def members(file) -> list[Member]:
    """All members of a ZIP file (with ``size()`` and ``read_at(n, offset)``), in its order."""
    size = file.size()
    start = max(0, size - 22 - FULL16 - 20)
    tail = file.read_at(size - start, start)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    count, length, offset = struct.unpack("<10xHII2x", tail[at:at + 22])
    if tail[at - 20:at - 16] == LOCATOR64 and at >= 20:
        end = file.read_at(56, struct.unpack("<8xQ4x", tail[at - 20:at])[0])
        if end[:4] != END64:
            raise ValueError("damaged ZIP archive: its ZIP64 end record is missing")
        count, length, offset = struct.unpack("<32xQQQ", end)
    directory, found, at = file.read_at(length, offset), [], 0
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("damaged ZIP archive: its directory is cut short")
        flags, method, packed, plain, name, extra, comment, header = struct.unpack(
            "<8xHH8xIIHHH8xI", directory[at:at + 46])
        at += 46
        text = directory[at:at + name].decode("utf-8" if flags & 0x800 else "cp437")
        if FULL32 in (packed, plain, header):
            packed, header = _wide(directory[at + name:at + name + extra], packed, plain, header)
        found.append(Member(text, method, packed, header))
        at += name + extra + comment
    return found


def _wide(extra: bytes, packed: int, plain: int, header: int) -> tuple[int, int]:
    """64-bit size and offset from the extra field, which holds only those that need it."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack("<HH", extra[at:at + 4])
        if kind == 1:
            values = iter(struct.unpack(f"<{length // 8}Q", extra[at + 4:at + 4 + length // 8 * 8]))
            if plain == FULL32:
                next(values)
            packed = next(values) if packed == FULL32 else packed
            return packed, next(values) if header == FULL32 else header
        at += 4 + length
    raise ValueError("damaged ZIP archive: a ZIP64 field is missing")


def data_start(file, member: Member) -> int:
    """Where the member's bytes begin; its local header can be longer than its entry."""
    head = file.read_at(30, member.header)
    if head[:4] != LOCAL:
        raise ValueError(f"damaged ZIP archive: {member.name} isn't where its entry says")
    return member.header + 30 + sum(struct.unpack("<26xHH", head))
