"""Helpers to encode and decode small test images independently of the library's codec."""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np

PNG_MODES = {0: "grey", 2: "rgb", 3: "palette", 4: "grey_alpha", 6: "rgba"}
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class ImageMetadata(NamedTuple):
    image_format: str
    color_mode: str
    width: int
    height: int


def random_pixels(width, height, channels, seed=0, levels=256):
    return np.random.default_rng(seed).integers(
        0, levels, (height, width, channels), np.uint8
    )


def png(pixels, colour_type=2, depth=8, width=None, **chunks):
    """Encode the row bytes in ``pixels`` as a PNG. Pass ``width`` if samples are not 8-bit."""
    header = struct.pack(
        ">IIBBxxx", width or pixels.shape[1], len(pixels), depth, colour_type
    )
    scanlines = b"".join(b"\0" + row.tobytes() for row in pixels)
    content = b"\x89PNG\r\n\x1a\n"
    for chunk_type, body in {
        "IHDR": header,
        **chunks,
        "IDAT": zlib.compress(scanlines),
        "IEND": b"",
    }.items():
        chunk = chunk_type.encode() + body
        content += (
            struct.pack(">I", len(body)) + chunk + struct.pack(">I", zlib.crc32(chunk))
        )
    return content


def bmp(pixels, palette=()):
    height, width, channels = pixels.shape
    rows = (row[:, ::-1].tobytes() for row in pixels[::-1])
    body = b"".join(row + bytes(-len(row) % 4) for row in rows)
    colour_table = b"".join(
        bytes([blue, green, red, 0]) for red, green, blue in palette
    )
    pixel_offset = 54 + len(colour_table)
    file_header = struct.pack("<2sI4xI", b"BM", pixel_offset + len(body), pixel_offset)
    info_header = struct.pack(
        "<IiiHH4xI16x", 40, width, height, 1, 8 * channels, len(body)
    )
    return file_header + info_header + colour_table + body


def tiff(pixels, photometric):
    height, width, channels = pixels.shape
    tags = {
        256: width,
        257: height,
        258: 8,
        259: 1,
        262: photometric,
        273: 8,
        277: channels,
    }
    tags |= {278: height, 279: pixels.size}
    entries = b"".join(
        struct.pack("<HHII", tag, 3, 1, value) for tag, value in tags.items()
    )
    ifd = struct.pack("<H", len(tags)) + entries + bytes(4)
    return b"II*\0" + struct.pack("<I", 8 + pixels.size) + pixels.tobytes() + ifd


def gif(indexes, palette):
    """Encode a 128-colour GIF. An LZW clear code before every pixel avoids compression."""
    height, width, _ = indexes.shape
    codes = b"".join(bytes([2, 128, index]) for index in indexes.flat) + bytes(
        [1, 129, 0]
    )
    header = b"GIF89a" + struct.pack("<HHBxx", width, height, 0xF6) + palette.tobytes()
    return header + b"," + struct.pack("<4xHHxB", width, height, 7) + codes + b";"


def jpeg(width, height, samples=(90, 128, 128), segments=()):
    """Encode a solid-colour baseline JPEG whose stored component values are ``samples``."""
    component_ids = range(1, len(samples) + 1)
    frame = struct.pack(">BHHB", 8, height, width, len(samples))
    scan = bytes([len(samples)]) + b"".join(
        bytes([component_id, 0]) for component_id in component_ids
    )
    headers = [
        *segments,
        (0xDB, bytes([0] + [8] * 64)),
        (
            0xC0,
            frame
            + b"".join(
                bytes([component_id, 0x11, 0]) for component_id in component_ids
            ),
        ),
        (0xC4, bytes([0x00, 0, 0, 0, 9, *[0] * 12, *range(9)])),
        (0xC4, bytes([0x10, 1, *[0] * 15, 0])),
        (0xDA, scan + bytes([0, 63, 0])),
    ]
    bits = ""
    for level in (sample - 128 for sample in samples):
        size = abs(level).bit_length()
        magnitude = level if level > 0 else level + 2**size - 1
        bits += f"{size:04b}" + (f"{magnitude:0{size}b}" if size else "") + "0"
    bits += "00000" * len(samples) * (-(-width // 8) * -(-height // 8) - 1)
    bits += "1" * (-len(bits) % 8)
    scan_data = int(bits, 2).to_bytes(len(bits) // 8, "big").replace(b"\xff", b"\xff\0")
    packed_headers = (
        struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body
        for marker, body in headers
    )
    return b"\xff\xd8" + b"".join(packed_headers) + scan_data + b"\xff\xd9"


def facts(content):
    """Parse metadata from the image headers. Return ``None`` for truncated or non-image files."""
    content = bytes(content or b"")
    if content.startswith(b"\xff\xd8\xff") and content.endswith(b"\xff\xd9"):
        offset = 2
        while content[offset + 1] != 0xC0:
            offset += 2 + int.from_bytes(content[offset + 2 : offset + 4], "big")
        height, width, channels = struct.unpack_from(">HHB", content, offset + 5)
        return ImageMetadata(
            "jpeg", {1: "grey", 3: "rgb", 4: "other"}[channels], width, height
        )
    if content.startswith(b"\x89PNG") and content[-8:-4] == b"IEND":
        return ImageMetadata(
            "png", PNG_MODES[content[25]], *struct.unpack_from(">II", content, 16)
        )
    if content.startswith(b"GIF8") and content.endswith(b"\0;"):
        return ImageMetadata("gif", "palette", *struct.unpack_from("<HH", content, 6))
    if content.startswith(b"BM") and int.from_bytes(content[2:6], "little") == len(
        content
    ):
        mode = "rgb" if content[28] == 24 else "palette"
        return ImageMetadata("bmp", mode, *struct.unpack_from("<ii", content, 18))
    if content.startswith(b"II*\0") and (tags := _parse_tiff_tags(content)):
        return ImageMetadata(
            "tiff", {1: "grey", 3: "rgb"}[tags[277]], tags[256], tags[257]
        )
    return None


def rgb(content):
    """Decode a basic 8-bit PNG, GIF, BMP or TIFF into an RGB pixel array."""
    content = bytes(content)
    image_format, _, width, height = facts(content)
    if image_format == "png":
        pixels = _decode_png_pixels(content, width, height)
    elif image_format == "gif":
        pixels = _decode_gif_pixels(content, width, height)
    elif image_format == "bmp":
        rows = np.frombuffer(content[54:], np.uint8).reshape(height, -1)
        pixels = rows[::-1, : 3 * width].reshape(height, width, 3)[..., ::-1]
    else:
        tags = _parse_tiff_tags(content)
        samples = np.frombuffer(
            content, np.uint8, width * height * tags[277], tags[273]
        )
        pixels = samples.reshape(height, width, -1)
    return pixels[..., :3] if pixels.shape[2] >= 3 else pixels[..., [0, 0, 0]]


def _parse_tiff_tags(content):
    start = int.from_bytes(content[4:8], "little") + 2
    end = start + 12 * int.from_bytes(content[start - 2 : start], "little")
    return (
        dict(struct.iter_unpack("<H6xI", content[start:end]))
        if end <= len(content)
        else None
    )


def _decode_png_pixels(content, width, height):
    chunks, offset = {}, 8
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + size]
        )
        offset += size + 12
    channels = _PNG_CHANNELS[content[25]]
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    rows = [[0] * (channels + channels * width)]
    for filter_type, *values in scanlines.tolist():
        prev_row, row = rows[-1], [0] * channels + values
        for x in range(channels, len(row)) if filter_type else ():
            left, up, up_left = row[x - channels], prev_row[x], prev_row[x - channels]
            paeth = min(
                left,
                up,
                up_left,
                key=lambda candidate: abs(left + up - up_left - candidate),
            )
            row[x] = (
                row[x] + (0, left, up, (left + up) // 2, paeth)[filter_type]
            ) % 256
        rows.append(row)
    pixels = np.array(rows, np.uint8)[1:, channels:].reshape(height, width, channels)
    if content[25] == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[..., 0]]
    return pixels


def _decode_gif_pixels(content, width, height):
    offset = 13 + 3 * 2 ** (content[10] % 8 + 1)
    palette = np.frombuffer(content[13:offset], np.uint8).reshape(-1, 3)
    clear_code = 2 ** content[offset + 10]
    offset = offset + 11
    lzw_data = b""
    while content[offset]:
        lzw_data += content[offset + 1 : offset + 1 + content[offset]]
        offset += 1 + content[offset]
    bits = int.from_bytes(lzw_data, "little")
    indexes = []
    prev_entry = []
    code_table = [[index] for index in range(clear_code + 2)]
    while len(indexes) < width * height:
        code_size = min(12, len(code_table).bit_length())
        code = bits % 2**code_size
        bits = bits >> code_size
        if code == clear_code:
            code_table = code_table[: clear_code + 2]
            prev_entry = []
            continue
        entry = (
            code_table[code] if code < len(code_table) else prev_entry + prev_entry[:1]
        )
        if prev_entry:
            code_table.append(prev_entry + entry[:1])
        indexes += entry
        prev_entry = entry
    return palette[np.reshape(indexes, (height, width))]
