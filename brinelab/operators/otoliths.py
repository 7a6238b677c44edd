"""Extract size and shape features from images of a bright otolith on a dark background."""

import math

import numpy as np
from pyspark.sql import DataFrame

from brinelab.operators.images import map_images
from brinelab.sources import png

SHAPE_TRAITS = ("elongation", "tilt", "squareness", "pointedness", "shade", "mottling")

# Segmentation threshold for measurements: a pixel is foreground if its first channel is at least this value.
OTOLITH_BRIGHTNESS_THRESHOLD = 128
# Segmentation threshold for shape traits: a pixel is foreground if its min-max scaled intensity exceeds this value.
_OTOLITH_RELATIVE_THRESHOLD = 0.35


def measure_otoliths(images: DataFrame) -> DataFrame:
    """Measure otolith area, length, height, perimeter, aspect ratio and circularity for each readable image."""
    measurements = map_images(
        images,
        _measure_otolith,
        "area_px bigint, length_px int, height_px int, perimeter_px bigint",
    )
    return measurements.filter("error IS NULL").selectExpr(
        "* EXCEPT (error)",
        "try_divide(length_px, height_px) AS aspect_ratio",
        "try_divide(4 * pi() * area_px, pow(perimeter_px, 2)) AS circularity",
    )


def extract_shape_traits(images: DataFrame) -> DataFrame:
    """Compute ``SHAPE_TRAITS`` for each readable image. The traits are null if no otolith is detected.

    They are invariant to scale, translation and exposure, which makes them suitable as model features.
    """
    traits = map_images(
        images,
        _compute_shape_traits,
        ", ".join(f"{name} double" for name in SHAPE_TRAITS),
    )
    return traits.filter("error IS NULL").drop("error")


def _measure_otolith(data: bytes) -> dict:
    row_counts = []
    column_counts = 0
    shared_edges = 0
    previous_row = False
    for band in png.Image(data).bands():
        mask = band[..., 0] >= OTOLITH_BRIGHTNESS_THRESHOLD
        row_counts.append(np.count_nonzero(mask, axis=1))
        column_counts += np.count_nonzero(mask, axis=0)
        neighbours = (
            mask[0] & previous_row,
            mask[1:] & mask[:-1],
            mask[:, 1:] & mask[:, :-1],
        )
        shared_edges = shared_edges + sum(map(np.count_nonzero, neighbours))
        previous_row = mask[-1]
    columns = np.flatnonzero(column_counts)
    rows = np.flatnonzero(np.concatenate(row_counts))
    area = int(column_counts.sum())
    return {
        "area_px": area,
        "length_px": int(columns[-1] - columns[0] + 1) if columns.size else 0,
        "height_px": int(rows[-1] - rows[0] + 1) if rows.size else 0,
        "perimeter_px": 4 * area - 2 * shared_edges,
    }


def _compute_shape_traits(data: bytes) -> dict:
    """Compute shape traits in three passes over the image: intensity histogram, centroid and spread, then moments."""
    image = png.Image(data)
    histogram = sum(
        np.bincount(band[..., 0].ravel(), minlength=256) for band in image.bands()
    )
    min_intensity, max_intensity = np.flatnonzero(histogram)[[0, -1]].tolist()
    if min_intensity == max_intensity:
        return {}
    threshold = min_intensity + _OTOLITH_RELATIVE_THRESHOLD * (
        max_intensity - min_intensity
    )
    foreground_hist = histogram[: max_intensity + 1] * (
        np.arange(max_intensity + 1) > threshold
    )

    row_counts, column_counts = [], 0
    for band in image.bands():
        mask = band[..., 0] > threshold
        row_counts.append(mask.sum(axis=1))
        column_counts += mask.sum(axis=0)
    (y_std, y_powers), (x_std, x_powers) = _standardise_positions(
        np.concatenate(row_counts)
    ), _standardise_positions(column_counts)
    y_powers_by_band = np.split(
        y_powers, np.cumsum(list(map(len, row_counts)))[:-1], axis=1
    )
    sums = sum(
        np.einsum("py,yx->px", powers, band[..., 0] > threshold)
        for powers, band in zip(y_powers_by_band, image.bands())
    )
    moments = sums @ x_powers.T / foreground_hist.sum()
    intensities = np.arange(max_intensity + 1) / max_intensity
    median_intensity = intensities[
        np.searchsorted(foreground_hist.cumsum(), foreground_hist.sum() / 2)
    ]
    return {
        "elongation": math.log(x_std / y_std),
        "tilt": moments[1, 1],
        "squareness": moments[2, 2],
        "pointedness": moments[4, 0] + moments[0, 4],
        "shade": median_intensity,
        "mottling": np.abs(intensities - median_intensity)
        @ foreground_hist
        / foreground_hist.sum(),
    }


def _standardise_positions(pixel_counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the pixel-weighted standard deviation along one axis, and powers 0 to 4 of each standardised position."""
    positions = np.arange(len(pixel_counts))
    weights = pixel_counts / pixel_counts.sum()
    offsets = positions - positions @ weights
    # Each pixel is a unit square, which adds a variance of 1/12.
    std = math.sqrt(np.square(offsets) @ weights + 1 / 12)
    return std, np.vander(offsets / std, 5, increasing=True).T
