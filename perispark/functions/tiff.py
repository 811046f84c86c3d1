"""Baseline TIFF reading: strips of 8 bits per sample, uncompressed or packed with PackBits."""

from __future__ import annotations

import struct

import numpy as np

_TYPE_SIZES = {1: 1, 3: 2, 4: 4}
_FORMATS = {1: "B", 3: "H", 4: "I"}

WIDTH, HEIGHT, BITS, COMPRESSION, PHOTOMETRIC = 256, 257, 258, 259, 262
STRIP_OFFSETS, SAMPLES, ROWS_PER_STRIP, STRIP_COUNTS, PLANAR = 273, 277, 278, 279, 284

# Values of the compression tag.
UNCOMPRESSED, PACK_BITS = 1, 32773


def is_tiff_signature(data: bytes) -> bool:
    return data[:4] in (b"II*\x00", b"MM\x00*")


def _tags(data: bytes) -> dict[int, tuple]:
    order = "<" if data[:2] == b"II" else ">"
    (offset,) = struct.unpack(order + "I", data[4:8])
    if offset + 2 > len(data):
        raise ValueError("IFD outside file")
    (n,) = struct.unpack(order + "H", data[offset:offset + 2])
    end = offset + 2 + 12 * n
    if end > len(data):
        raise ValueError("IFD truncated")
    tags: dict[int, tuple] = {}
    for i in range(n):
        entry = data[offset + 2 + 12 * i: offset + 14 + 12 * i]
        tag, typ, count = struct.unpack(order + "HHI", entry[:8])
        if typ not in _TYPE_SIZES:
            continue
        size = _TYPE_SIZES[typ] * count
        if size <= 4:
            raw = entry[8:8 + size]
        else:
            (where,) = struct.unpack(order + "I", entry[8:12])
            if where + size > len(data):
                raise ValueError("tag data outside file")
            raw = data[where:where + size]
        tags[tag] = struct.unpack(order + _FORMATS[typ] * count, raw)
    return tags


def unpack_bits(packed: bytes, size: int) -> bytes:
    """The first ``size`` bytes of PackBits data; fewer if it ends early.

    A count below 128 precedes one more literal byte than it says; a count above 128
    repeats the next byte 257 minus count times.
    """
    out = bytearray()
    at = 0
    while at < len(packed) and len(out) < size:
        count = packed[at]
        if count < 128:
            out += packed[at + 1:at + count + 2]
            at += count + 2
        else:
            out += packed[at + 1:at + 2] * (257 - count if count > 128 else 0)
            at += 2 if count > 128 else 1
    return bytes(out[:size])


def _layout(data: bytes) -> tuple[int, int, int, list[tuple[int, int]], int | None] | None:
    """``(width, height, channels, strips, rows)`` of a baseline 8-bit TIFF whose strips lie in the file.

    ``rows`` is the number of pixel rows in each packed strip, None for an uncompressed file.
    """
    if not is_tiff_signature(data):
        return None
    try:
        tags = _tags(data)
        width = tags[WIDTH][0]
        height = tags[HEIGHT][0]
        channels = tags.get(SAMPLES, (1,))[0]
        bits = tags.get(BITS, (1,) * channels)
        if any(b != 8 for b in bits):
            return None
        compression = tags.get(COMPRESSION, (UNCOMPRESSED,))[0]
        if compression not in (UNCOMPRESSED, PACK_BITS) or tags.get(PLANAR, (1,))[0] != 1:
            return None
        if PHOTOMETRIC not in tags:
            return None
        offsets = tags[STRIP_OFFSETS]
        counts = tags[STRIP_COUNTS]
        if len(offsets) != len(counts) or width <= 0 or height <= 0:
            return None
        strips = list(zip(offsets, counts))
        if any(off + cnt > len(data) for off, cnt in strips):
            return None
        if compression == PACK_BITS:
            return width, height, channels, strips, min(height, tags.get(ROWS_PER_STRIP, (height,))[0])
        if sum(cnt for _, cnt in strips) < width * height * channels:
            return None
        return width, height, channels, strips, None
    except (KeyError, IndexError, ValueError, struct.error):
        return None


def is_complete_tiff(data: bytes | None) -> bool:
    """True when ``read_tiff`` would decode the file; of an uncompressed one, only the header and strip bounds are read."""
    layout = None if data is None else _layout(bytes(data))
    return layout is not None and (layout[-1] is None or read_tiff(data) is not None)


def read_tiff(data: bytes | None) -> tuple[int, int, int, bytes] | None:
    """``(width, height, channels, samples)`` of a complete baseline TIFF, else None.

    Samples are one byte each, row by row from the top, channels interleaved.
    """
    if data is None:
        return None
    data = bytes(data)
    layout = _layout(data)
    if layout is None:
        return None
    width, height, channels, strips, rows = layout
    size = width * height * channels
    parts = [data[off:off + cnt] for off, cnt in strips]
    if rows is not None:
        parts = [unpack_bits(part, rows * width * channels) for part in parts]
    samples = b"".join(parts)[:size]
    return (width, height, channels, samples) if len(samples) == size else None


def write_tiff(pixels: np.ndarray) -> bytes:
    """Encode a 2-D uint8 array as an uncompressed grey TIFF (one strip)."""
    height, width = pixels.shape
    body = np.ascontiguousarray(pixels, dtype=np.uint8).tobytes()
    entries = [(WIDTH, 3, 1, width), (HEIGHT, 3, 1, height), (BITS, 3, 1, 8), (COMPRESSION, 3, 1, 1),
               (PHOTOMETRIC, 3, 1, 1), (STRIP_OFFSETS, 4, 1, 0), (SAMPLES, 3, 1, 1),
               (ROWS_PER_STRIP, 3, 1, height), (STRIP_COUNTS, 4, 1, len(body))]
    ifd_size = 2 + 12 * len(entries) + 4
    data_offset = 8 + ifd_size
    out = bytearray(b"II*\x00" + struct.pack("<I", 8) + struct.pack("<H", len(entries)))
    for tag, typ, count, value in entries:
        if tag == STRIP_OFFSETS:
            value = data_offset
        if typ == 3:
            out += struct.pack("<HHIHH", tag, typ, count, value, 0)
        else:
            out += struct.pack("<HHII", tag, typ, count, value)
    out += struct.pack("<I", 0)
    out += body
    return bytes(out)
