"""Codec for the PNG subset that the photo stations write: 8 bits per channel, no palette, no interlacing."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_HEADER_FORMAT = ">IIBBBBB"
# Colour type to channel count: grey, RGB, grey with alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
# Approximate number of bytes decoded at a time. A few kilobytes can decompress to more than a worker's memory.
BAND_BYTES = 2**24
# Maximum width or height for batch decoding, which limits each image's pixel data to 64 KB.
SMALL_IMAGE_MAX_SIDE = 128


class UnreadableImageError(ValueError):
    """Raised when a file is truncated, corrupt or not a supported PNG."""


class Image:
    """A PNG file of any size. Chunks are validated on construction, and pixel data lazily as it is read."""

    def __init__(self, data: bytes):
        header, self.compressed = _read_chunks(data)
        self.width, self.height, bit_depth, colour_type, *methods = struct.unpack(
            _HEADER_FORMAT, header
        )
        if bit_depth != 8 or colour_type not in _CHANNELS or any(methods):
            raise UnreadableImageError("unsupported kind of PNG")
        if not self.width or not self.height:
            raise UnreadableImageError("no pixels")
        self.row_bytes = 1 + self.width * _CHANNELS[colour_type]
        self.band_rows = max(1, BAND_BYTES // self.row_bytes)

    def verify(self) -> None:
        """Raise :class:`UnreadableImageError` if the pixel data is invalid. Much cheaper than a full decode."""
        for _ in self._filtered_bands():
            pass

    def bands(self) -> Iterable[np.ndarray]:
        """Return consecutive bands of pixels, each shaped (rows, width, channels). Single-band images are cached."""
        return (
            self._only_band if self.height <= self.band_rows else self._decoded_bands()
        )

    @cached_property
    def _only_band(self) -> list[np.ndarray]:
        return list(self._decoded_bands())

    def _decoded_bands(self) -> Iterator[np.ndarray]:
        """Yield decoded bands. Filters can reference the previous row, so it is prepended, unfiltered, for decoding."""
        previous_row = 0
        for band in self._filtered_bands():
            scanlines = np.pad(band, ((1, 0), (0, 0)))
            scanlines[0, 1:] = previous_row
            pixels = _unfilter(
                scanlines[:, 0],
                scanlines[:, 1:].reshape(len(scanlines), self.width, -1),
            )[1:]
            previous_row = pixels[-1].flatten()
            yield pixels

    def _filtered_bands(self) -> Iterator[np.ndarray]:
        """Yield bands of decompressed scanlines. Each scanline is a filter type followed by the filtered bytes."""
        decompressor = zlib.decompressobj()
        pending = self.compressed
        for start_row in range(0, self.height, self.band_rows):
            is_last = start_row + self.band_rows >= self.height
            size = min(self.band_rows, self.height - start_row) * self.row_bytes
            try:
                raw, pending = (
                    decompressor.decompress(pending, size + is_last),
                    decompressor.unconsumed_tail,
                )
            except zlib.error as error:
                raise UnreadableImageError("damaged pixel data") from error
            if len(raw) != size or decompressor.eof != is_last:
                raise UnreadableImageError("pixel data does not match the image size")
            scanlines = np.frombuffer(raw, np.uint8).reshape(-1, self.row_bytes)
            if scanlines[:, 0].max() > _PAETH:
                raise UnreadableImageError("unknown row filter")
            yield scanlines


def decode(data: bytes) -> np.ndarray:
    """Decode a whole PNG file into an array shaped (height, width, channels)."""
    return np.concatenate(list(Image(data).bands()))


def decode_small(files: Iterable[bytes]) -> dict[int, np.ndarray]:
    """Return the pixels of small images keyed by input index, skipping large or unreadable files.

    Images are decoded as a batch because a single small image's diagonals are too short to vectorise efficiently.
    """
    decoded, diagonal_batch = {}, {}
    for index, data in enumerate(files):
        try:
            image = Image(data)
            if max(image.width, image.height) > SMALL_IMAGE_MAX_SIDE:
                continue
            scanlines = np.concatenate(list(image._filtered_bands()))
        except UnreadableImageError:
            continue
        filters = scanlines[:, 0]
        filtered = scanlines[:, 1:].reshape(image.height, image.width, -1)
        if filters.max() >= _AVERAGE:
            diagonal_batch[index] = filters, filtered
        else:
            decoded[index] = _unfilter(filters, filtered)
    if diagonal_batch:
        decoded.update(
            zip(diagonal_batch, _unfilter_batch(list(diagonal_batch.values())))
        )
    return decoded


def encode(pixels: np.ndarray) -> bytes:
    """Encode an array shaped (height, width, channels) as a PNG file."""
    height, width, channels = pixels.shape
    colour_type = next(code for code, count in _CHANNELS.items() if count == channels)
    scanlines = np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0)))
    header = struct.pack(_HEADER_FORMAT, width, height, 8, colour_type, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines.tobytes()), b"IEND")
    framed_chunks = [
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    ]
    return _SIGNATURE + b"".join(framed_chunks)


def _read_chunks(data: bytes) -> tuple[bytes, bytes]:
    """Verify every chunk's CRC and return the IHDR payload and the concatenated IDAT payloads."""
    if not data.startswith(
        _SIGNATURE + struct.calcsize(_HEADER_FORMAT).to_bytes(4) + b"IHDR"
    ):
        raise UnreadableImageError("not a PNG file")
    start, payloads = len(_SIGNATURE), {}
    while b"IEND" not in payloads:
        end = start + 8 + int.from_bytes(data[start : start + 4])
        if end + 4 > len(data):
            raise UnreadableImageError("truncated file")
        chunk = data[start + 4 : end]
        if zlib.crc32(chunk) != int.from_bytes(data[end : end + 4]):
            raise UnreadableImageError("wrong checksum")
        payloads.setdefault(chunk[:4], []).append(chunk[4:])
        start = end + 4
    return payloads[b"IHDR"][0], b"".join(payloads.get(b"IDAT", ()))


def _unfilter(filters: np.ndarray, filtered: np.ndarray) -> np.ndarray:
    if filters.max() >= _AVERAGE:
        return _unfiltered_by_diagonals(filters[:, None], filtered)
    pixels = filtered.copy()
    if not filters.any():
        return pixels
    pixels[filters == _SUB] = filtered[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for y in np.flatnonzero(filters[1:] == _UP):
        pixels[y + 1] += pixels[y]
    return pixels


def _unfilter_batch(photos: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Unfilter images stacked along the channel axis. Right and bottom padding does not affect their pixels."""
    heights, widths, channels = zip(*[filtered.shape for _, filtered in photos])
    stack = np.zeros((max(heights), max(widths), sum(channels)), np.uint8)
    stack_filters = np.zeros_like(stack[:, 0])
    regions = []
    for (filters, filtered), end in zip(photos, np.cumsum(channels)):
        height, width, depth = filtered.shape
        regions.append(np.s_[:height, :width, end - depth : end])
        stack[regions[-1]] = filtered
        stack_filters[:height, end - depth : end] = filters[:, None]
    pixels = _unfiltered_by_diagonals(stack_filters, stack)
    return [pixels[region] for region in regions]


def _unfiltered_by_diagonals(filters: np.ndarray, filtered: np.ndarray) -> np.ndarray:
    """Reverse any combination of PNG filters, one anti-diagonal at a time.

    A pixel depends only on pixels to its left and above it, so each anti-diagonal can be vectorised.
    ``filters`` has either one column shared by all channels or one column per channel.
    """
    height, width, _ = filtered.shape
    filter_masks = np.stack(
        [filters == filter_type for filter_type in (_SUB, _UP, _AVERAGE, _PAETH)]
    ).astype(np.int16)
    padded = np.pad(filtered, ((1, 0), (1, 0), (0, 0))).astype(np.int16)
    flat = padded.reshape(-1, padded.shape[2])
    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(height, diagonal + 1)
        # In the padded image, moving one row down and one column left is a stride of exactly ``width`` pixels.
        corner, up, left, pixel = [
            flat[diagonal + k :: width][top:bottom]
            for k in (0, 1, width + 1, width + 2)
        ]
        d_left = np.abs(up - corner)
        d_up = np.abs(left - corner)
        d_corner = np.abs(left + up - 2 * corner)
        paeth = np.where(
            d_left <= np.minimum(d_up, d_corner),
            left,
            np.where(d_up <= d_corner, up, corner),
        )
        is_sub, is_up, is_average, is_paeth = filter_masks[:, top:bottom]
        pixel += (
            is_sub * left
            + is_up * up
            + is_average * ((left + up) >> 1)
            + is_paeth * paeth
        )
        pixel &= 255
    return padded[1:, 1:].astype(np.uint8)
