"""A small GIF reader, to compare written images with their pixels."""

from __future__ import annotations

import numpy as np


def decode_gif(data: bytes) -> np.ndarray:
    """First frame of a GIF as palette-mapped grey values (the red channel)."""
    if data[:6] not in (b"GIF87a", b"GIF89a"):
        raise ValueError("not a GIF")
    packed = data[10]
    pos = 13
    palette = None
    if packed & 0x80:
        n = 2 << (packed & 7)
        palette = np.frombuffer(data[pos:pos + 3 * n], dtype=np.uint8).reshape(n, 3)
        pos += 3 * n
    while data[pos] == 0x21:
        pos += 2
        while data[pos]:
            pos += data[pos] + 1
        pos += 1
    if data[pos] != 0x2C:
        raise ValueError("no image")
    width = int.from_bytes(data[pos + 5:pos + 7], "little")
    height = int.from_bytes(data[pos + 7:pos + 9], "little")
    lpacked = data[pos + 9]
    pos += 10
    if lpacked & 0x80:
        n = 2 << (lpacked & 7)
        palette = np.frombuffer(data[pos:pos + 3 * n], dtype=np.uint8).reshape(n, 3)
        pos += 3 * n
    min_size = data[pos]
    pos += 1
    blocks = bytearray()
    while data[pos]:
        blocks += data[pos + 1:pos + 1 + data[pos]]
        pos += data[pos] + 1
    indices = _lzw_decode(bytes(blocks), min_size)[: width * height]
    grey = palette[np.frombuffer(bytes(indices), dtype=np.uint8), 0]
    return grey.reshape(height, width)


def _lzw_decode(data: bytes, min_size: int) -> bytearray:
    clear = 1 << min_size
    eoi = clear + 1
    size = min_size + 1
    table: list[bytes] = [bytes([i]) for i in range(clear)] + [b"", b""]
    out = bytearray()
    prev: bytes | None = None
    acc = 0
    nbits = 0
    pos = 0
    while True:
        while nbits < size and pos < len(data):
            acc |= data[pos] << nbits
            nbits += 8
            pos += 1
        if nbits < size:
            break
        code = acc & ((1 << size) - 1)
        acc >>= size
        nbits -= size
        if code == clear:
            table = table[: clear + 2]
            size = min_size + 1
            prev = None
            continue
        if code == eoi:
            break
        if code < len(table):
            entry = table[code]
            if prev is not None:
                table.append(prev + entry[:1])
        elif prev is not None:
            entry = prev + prev[:1]
            table.append(entry)
        else:
            raise ValueError("bad LZW code")
        out += entry
        prev = entry
        if len(table) == (1 << size) and size < 12:
            size += 1
    return out
