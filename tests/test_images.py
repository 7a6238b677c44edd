"""Tests for the PNG codec, thumbnail generation and the thumbnail store. Corrupt inputs are synthetic."""

import time
import tracemalloc
import zlib

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from brinelab.jobs.thumbnails import ThumbnailStore
from brinelab.operators import images, otoliths
from brinelab.sources import png
from tests.support import brute_force
from tests.support.builders import image_files, make_png_file, make_png_from_stream
from tests.support.compare import assert_same_rows

NOISE = np.random.default_rng(0).integers(256, size=(11, 9, 4), dtype=np.uint8)
VALID_PNG = make_png_file(NOISE)


@pytest.mark.parametrize("channels", [1, 2, 3, 4])
@pytest.mark.parametrize(
    "filters", [(0,), (1,), (2,), (3,), (4,), (2, 1, 2, 0), (4, 1, 2, 3, 0)]
)
def test_all_filters_decode_and_encoding_is_lossless(channels, filters):
    for height, width in ((11, 9), (3, 9), (1, 9), (11, 1), (1, 1)):
        pixels = NOISE[:height, :width, :channels]
        np.testing.assert_array_equal(
            png.decode(make_png_file(pixels, filters)), pixels
        )
        np.testing.assert_array_equal(png.decode(png.encode(pixels)), pixels)


def mixed_photos() -> list[tuple[np.ndarray, bytes]]:
    """Return (pixels, PNG bytes) pairs for small images of several sizes, covering every channel count and filter type."""
    shapes = [
        (*size, channels)
        for size in ((11, 9), (3, 9), (11, 1), (1, 1))
        for channels in (1, 2, 3, 4)
    ]
    pixel_arrays = [
        NOISE[:height, :width, :channels] for height, width, channels in shapes
    ]
    filter_sequences = [(0,), (1,), (2,), (3,), (4,), (4, 1, 2, 3, 0)]
    return [
        (pixels, make_png_file(pixels, filters))
        for pixels in pixel_arrays
        for filters in filter_sequences
    ]


def test_small_images_are_unfiltered_in_one_diagonal_pass(monkeypatch):
    calls = []
    original_unfilter = png._unfiltered_by_diagonals
    monkeypatch.setattr(
        png,
        "_unfiltered_by_diagonals",
        lambda *arrays: calls.append(1) or original_unfilter(*arrays),
    )
    pixel_arrays, files = zip(*mixed_photos())
    decoded = png.decode_small(
        [
            VALID_PNG[:-1],
            make_png_file(np.zeros((1, png.SMALL_IMAGE_MAX_SIDE + 1))),
            *files,
        ]
    )
    assert len(calls) == 1
    np.testing.assert_equal(decoded, dict(enumerate(pixel_arrays, 2)))


@pytest.mark.parametrize("side", [4, 400])
def test_thumbnail_is_independent_of_other_images_in_batch(spark, monkeypatch, side):
    monkeypatch.setattr(images, "_GROUP_FILES", 5)
    files = {f"{k}.png": data for k, (_, data) in enumerate(mixed_photos())}
    expected = [
        (name, "ok", *images._make_thumbnail(data, side).values(), None)
        for name, data in files.items()
    ]
    expected.append(("cut.png", "failed", *[None] * 6, "truncated file"))
    assert_same_rows(
        images.thumbnails(
            image_files(spark, {"cut.png": VALID_PNG[:-1], **files}), side
        ),
        expected,
    )


def test_verify_detects_truncation_or_bit_flip_at_any_offset():
    for offset in range(len(VALID_PNG)):
        flipped = (
            VALID_PNG[:offset]
            + bytes([VALID_PNG[offset] ^ 4])
            + VALID_PNG[offset + 1 :]
        )
        for corrupted in (VALID_PNG[:offset], flipped):
            with pytest.raises(png.UnreadableImageError):
                png.Image(corrupted).verify()


@pytest.mark.parametrize(
    "data",
    [
        make_png_from_stream(2, 1, 0, b"no deflate stream"),
        make_png_from_stream(2, 1, 0, zlib.compress(b"\0\1\2")[:-2]),
        make_png_from_stream(2, 1, 0, zlib.compress(b"\0\1")),
        make_png_from_stream(2, 1, 0, zlib.compress(b"\0\1\2\3")),
        make_png_from_stream(2, 1, 0, zlib.compress(b"\5\1\2")),
        make_png_from_stream(1, 1, 0, zlib.compress(b"\0\1\2"), depth=16),
        make_png_from_stream(0, 1, 0, zlib.compress(b"\0")),
        make_png_from_stream(2**31, 2**31, 6, zlib.compress(b"\0")),
    ],
)
def test_rejects_invalid_image_data_despite_valid_checksums(data):
    with pytest.raises(png.UnreadableImageError):
        png.Image(data).verify()
    with pytest.raises(png.UnreadableImageError):
        png.decode(data)


@pytest.mark.parametrize("band_bytes", [1, 500])
def test_results_are_independent_of_band_size(monkeypatch, band_bytes):
    pixels = np.random.default_rng(1).integers(256, size=(47, 23, 3), dtype=np.uint8)
    data = make_png_file(pixels, (4, 2, 3, 1, 0, 2))
    expected = (
        images._make_thumbnail(data, 10),
        otoliths._measure_otolith(data),
        otoliths._compute_shape_traits(data),
    )
    monkeypatch.setattr(png, "BAND_BYTES", band_bytes)
    np.testing.assert_array_equal(png.decode(data), pixels)
    assert (
        images._make_thumbnail(data, 10),
        otoliths._measure_otolith(data),
        pytest.approx(otoliths._compute_shape_traits(data)),
    ) == expected


def test_half_gigabyte_image_is_processed_in_bounded_memory(spark):
    side, compressor = 23_200, zlib.compressobj(1)
    background_row = bytes(1 + side)
    otolith_row = bytes(1 + side // 2) + b"\xc8" * (side // 2)
    stream = (
        b"".join(
            compressor.compress(background_row if y < side // 2 else otolith_row)
            for y in range(side)
        )
        + compressor.flush()
    )
    data = make_png_from_stream(side, side, 0, stream)

    tracemalloc.start()
    thumbnail = images._make_thumbnail(data, 400)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < side * side / 4
    expected_pixels = np.pad(np.full((200, 200), 200), (200, 0))
    np.testing.assert_array_equal(
        png.decode(thumbnail["thumb_bytes"])[..., 0], expected_pixels
    )
    measurements = otoliths.measure_otoliths(
        image_files(spark, {"huge.png": data})
    ).first()
    assert measurements[1:5] == (side * side // 4, side // 2, side // 2, 2 * side)


@pytest.mark.parametrize(
    ("size", "fitted"),
    [
        ((400, 400), (400, 400)),
        ((100, 50), (100, 50)),
        ((800, 400), (400, 200)),
        ((5000, 2), (400, 1)),
        ((1, 900), (1, 400)),
        ((3, 800), (1, 400)),
        ((800, 3), (400, 2)),
        ((2000, 7), (400, 2)),
    ],
)
def test_fit_dimensions_picks_closest_aspect_ratio(size, fitted):
    assert images.fit_dimensions(*size, 400) == fitted


def test_thumbnails_preserve_source_image_content(spark):
    stripes = np.tile([255, 0, 0], (30, 200))
    gradient = np.tile(np.arange(800) // 4, (8, 1))
    files = {
        "stripes": make_png_file(stripes),
        "ramp": make_png_file(gradient),
        "small": VALID_PNG,
    }
    thumbnails = {
        row.file_name: row.thumb_bytes
        for row in images.thumbnails(image_files(spark, files)).collect()
    }

    assert brute_force.decode_first_channel(
        thumbnails["stripes"]
    ).mean() == pytest.approx(85, abs=0.5)
    np.testing.assert_array_equal(
        brute_force.decode_first_channel(thumbnails["ramp"]), gradient[::2, ::2]
    )
    np.testing.assert_array_equal(png.decode(thumbnails["small"]), NOISE)


def test_store_retries_failures_and_skips_existing_thumbnails(spark, tmp_path, caplog):
    path = str(tmp_path / "store")
    ThumbnailStore(spark, path).update(
        image_files(spark, {"a.png": VALID_PNG, "../b.png": b"half an upload"})
    )
    assert "1 files are not readable" in caplog.text

    store = ThumbnailStore(spark, path)
    store.update(
        image_files(spark, {"a.png": make_png_file(NOISE[:2]), "../b.png": VALID_PNG})
    )
    assert_same_rows(store.history(), [("a.png", 1, 1, 1), ("../b.png", 2, 2, 1)])

    assert store.export(str(tmp_path / "loose")) == 2
    exported = {file.name: file.read_bytes() for file in (tmp_path / "loose").iterdir()}
    assert exported == {"a.png": VALID_PNG, "..%2Fb.png": VALID_PNG}


def test_interrupted_run_keeps_output_of_completed_tasks(spark, tmp_path, monkeypatch):
    def fail_after_first_write(batches):
        for batch in batches:
            if "last.png" in batch["file_name"].to_pylist():
                deadline = time.monotonic() + 60
                while (
                    not list(tmp_path.glob("run_no=1/part-*"))
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.1)
                raise RuntimeError("stopped by the test")
            yield batch

    images_df = image_files(spark, {"first.png": VALID_PNG}).union(
        image_files(spark, {"last.png": VALID_PNG})
    )
    store = ThumbnailStore(spark, str(tmp_path))
    monkeypatch.setattr(images, "spread", lambda df: df)
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped by the test"):
        store.update(images_df.mapInArrow(fail_after_first_write, images_df.schema))

    store.update(images_df)
    assert_same_rows(store.history(), [("first.png", 1, 1, 1), ("last.png", 1, 2, 1)])
