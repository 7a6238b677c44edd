"""Operators for images (``file_name``, ``file_bytes``). Each file is decoded in the task that reads it."""

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brinelab.operators.distribution import spread
from brinelab.sources import png

THUMBNAIL_SIDE = 400
THUMBNAIL_FIELDS = "width int, height int, thumb_width int, thumb_height int, thumb_mean double, thumb_bytes binary"

# Maximum number of files per group when batch-decoding small images.
_GROUP_FILES = 256


def map_images(
    images: DataFrame,
    map_fn: Callable[..., dict],
    fields_ddl: str,
    decode_small: bool = False,
) -> DataFrame:
    """Return one row per image with the ``fields_ddl`` columns from ``map_fn``, or an ``error`` if unreadable.

    ``map_fn`` receives the file's bytes. With ``decode_small``, it also receives ``pixels`` for small images.
    """
    schema = StructType.fromDDL(f"file_name string, {fields_ddl}, error string")
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.RecordBatch) -> Iterator[dict]:
        decoded = (
            png.decode_small(data.as_py() or b"" for data in group["file_bytes"])
            if decode_small
            else {}
        )
        for index, (name, data) in enumerate(
            zip(group["file_name"].to_pylist(), group["file_bytes"])
        ):
            kwargs = {"pixels": decoded[index]} if index in decoded else {}
            try:
                yield {"file_name": name, **map_fn(data.as_py() or b"", **kwargs)}
            except png.UnreadableImageError as error:
                yield {"file_name": name, "error": str(error)}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                batch.slice(start, _GROUP_FILES)
                for start in range(0, len(batch), _GROUP_FILES)
            )
            yield pa.RecordBatch.from_pylist(
                [row for group in groups for row in process_group(group)], arrow_schema
            )

    return spread(images.select("file_name", "file_bytes")).mapInArrow(
        process_partition, schema
    )


def readable(images: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each image that is neither truncated nor corrupt."""
    return (
        map_images(images, _read_verified_size, "width int, height int")
        .where("error IS NULL")
        .select("file_name")
    )


def thumbnails(images: DataFrame, side: int = THUMBNAIL_SIDE) -> DataFrame:
    """Downscale each image to fit a square, as a PNG in ``thumb_bytes``. Unreadable files get status ``failed``."""
    resized = map_images(
        images, partial(_make_thumbnail, side=side), THUMBNAIL_FIELDS, decode_small=True
    )
    return resized.selectExpr(
        "file_name",
        "IF(error IS NULL, 'ok', 'failed') AS status",
        "* EXCEPT (file_name)",
    )


def fit_dimensions(width: int, height: int, side: int) -> tuple[int, int]:
    """Return the dimensions that fit within a square and best preserve the aspect ratio, without upscaling."""
    scale = Fraction(side, max(width, height))
    if scale >= 1:
        return width, height
    candidates = [
        (max(1, round_fn(width * scale)), max(1, round_fn(height * scale)))
        for round_fn in (math.floor, math.ceil)
    ]
    return min(
        candidates, key=lambda size: abs(Fraction(*size) - Fraction(width, height))
    )


def _read_verified_size(data: bytes) -> dict:
    image = png.Image(data)
    image.verify()
    return {"width": image.width, "height": image.height}


def _make_thumbnail(data: bytes, side: int, pixels: np.ndarray | None = None) -> dict:
    if pixels is not None and max(pixels.shape[:2]) <= side:
        return _thumbnail_fields(pixels.shape[1], pixels.shape[0], pixels, data)
    image = png.Image(data)
    width, height = image.width, image.height
    thumb_width, thumb_height = fit_dimensions(width, height, side)
    if (thumb_width, thumb_height) == (width, height):
        pixels = np.concatenate(list(image.bands()))
    else:
        transposed = np.ascontiguousarray(
            _downsample_rows(image.bands(), height, thumb_height).swapaxes(0, 1)
        )
        pixels = np.rint(
            _downsample_rows([transposed], width, thumb_width).swapaxes(0, 1)
        ).astype(np.uint8)
        data = png.encode(pixels)
    return _thumbnail_fields(width, height, pixels, data)


def _thumbnail_fields(width: int, height: int, pixels: np.ndarray, data: bytes) -> dict:
    thumb_height, thumb_width, _ = pixels.shape
    return {
        "width": width,
        "height": height,
        "thumb_width": thumb_width,
        "thumb_height": thumb_height,
        "thumb_mean": float(pixels[..., 0].mean()),
        "thumb_bytes": data,
    }


def _downsample_rows(bands: Iterable[np.ndarray], height: int, rows: int) -> np.ndarray:
    """Downsample rows by area averaging. Boundary rows are weighted by overlap to preserve mean brightness."""
    bin_height, bin_edges, downsampled = (
        height / rows,
        np.linspace(0, height, rows + 1),
        None,
    )
    for pixels in bands:
        if downsampled is None:
            downsampled = np.zeros((rows, *pixels.shape[1:]), np.float32)
        target_rows = slice(
            max(0, bin_edges.searchsorted(0, "right") - 1),
            bin_edges.searchsorted(len(pixels)),
        )
        starts, ends = (
            bounds[target_rows].clip(0, len(pixels))
            for bounds in (bin_edges[:-1], bin_edges[1:])
        )
        for offset in range(min(math.ceil(bin_height), len(pixels)) + 1):
            source_rows = starts.astype(int) + offset
            weights = (
                np.clip(
                    np.minimum(source_rows + 1, ends) - np.maximum(source_rows, starts),
                    0,
                    None,
                )
                / bin_height
            )
            downsampled[target_rows] += (
                pixels.take(source_rows, axis=0, mode="clip")
                * weights.astype(np.float32)[:, None, None]
            )
        bin_edges -= len(pixels)
    return downsampled
