"""Geospatial summaries of sample locations: markers, extents, density tiles and contiguous regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.functions.numeric import grid_cell_index
from brinelab.operators.abundance import filter_detections
from brinelab.operators.components import connected_components_by_part
from brinelab.operators.joins import lookup_join
from brinelab.operators.unified import has_coordinates
from brinelab.scratch import checkpoint

MAP_MARKERS = 2000

# Tiles per degree at zoom levels 1, 2 and 3; each level nests within the previous one.
_ZOOM_LEVELS = {1: 0.125, 2: 1, 3: 8}

# Grid cell IDs are row-major, with a stride far wider than the globe to prevent wraparound at 180 degrees.
_ROW_STRIDE = 2**32
# Side length, in grid cells, of the spatial partitions that are labelled independently.
_PARTITION_SIDE = 128


def filter_geolocated(samples: DataFrame) -> DataFrame:
    """Keep rows that have both latitude and longitude."""
    return samples.filter(has_coordinates())


def build_markers(
    samples: DataFrame, counts: DataFrame, limit: int = MAP_MARKERS
) -> DataFrame:
    """Return the first ``limit`` geolocated rows, with marker label columns and ASV richness for marker size."""
    markers = filter_geolocated(samples).selectExpr(
        "row_no",
        "latitude AS lat",
        "longitude AS lon",
        "sample_id",
        "species",
        "depth_m",
        "collection_date",
    )
    markers = checkpoint(markers.orderBy("row_no").limit(limit))
    # The limit bounds the broadcast size, and broadcasting lets the counts be filtered during the scan.
    richness = (
        filter_detections(counts)
        .join(F.broadcast(markers.select("sample_id")), "sample_id", "left_semi")
        .groupBy("sample_id")
        .agg(F.count_distinct("asv_id").alias("asv_count"))
    )
    return lookup_join(markers, richness, "sample_id").fillna({"asv_count": 0})


def compute_extent(samples: DataFrame) -> DataFrame:
    """Return one row with the geolocated row count and the min, max and range of each coordinate."""
    aggregations = [F.count("*").alias("samples")]
    for prefix, column in (("lat", "latitude"), ("lon", "longitude")):
        low, high = F.min(column), F.max(column)
        aggregations += [
            low.alias(f"{prefix}_min"),
            high.alias(f"{prefix}_max"),
            (high - low).alias(f"{prefix}_spread"),
        ]
    return filter_geolocated(samples).agg(*aggregations)


def density_tiles(samples: DataFrame) -> DataFrame:
    """Aggregate row count, species and mean depth per map tile. Coarser zoom levels are rolled up from the finest."""
    max_resolution = max(_ZOOM_LEVELS.values())
    finest_tiles = (
        filter_geolocated(samples)
        .groupBy(
            grid_cell_index("latitude", max_resolution).alias("y"),
            grid_cell_index("longitude", max_resolution).alias("x"),
            "species",
        )
        .agg(
            F.count("*").alias("samples"),
            F.sum("depth_m").alias("metres"),
            F.count("depth_m").alias("depths"),
        )
    )
    levels = [
        F.struct(
            F.lit(level).alias("zoom_level"),
            grid_cell_index("y", resolution / max_resolution)
            .cast("int")
            .alias("tile_y"),
            grid_cell_index("x", resolution / max_resolution)
            .cast("int")
            .alias("tile_x"),
        )
        for level, resolution in _ZOOM_LEVELS.items()
    ]
    tile_keys = ["zoom_level", "tile_y", "tile_x"]
    by_species = (
        finest_tiles.select("*", F.inline(F.array(*levels)))
        .groupBy(*tile_keys, "species")
        .agg(*[F.sum(name).alias(name) for name in ("samples", "metres", "depths")])
    )
    most_frequent = F.min(
        F.when(F.isnotnull("species"), F.struct(-F.col("samples"), "species"))
    )
    return by_species.groupBy(*tile_keys).agg(
        F.sum("samples").alias("samples"),
        F.count("species").alias("species_count"),
        most_frequent["species"].alias("top_species"),
        F.try_divide(F.sum("metres"), F.sum("depths")).alias("depth_mean"),
    )


def assign_regions(samples: DataFrame, cells_per_degree: int = 32) -> DataFrame:
    """Assign each row to a region: a connected component of occupied grid cells that share sides or corners.

    A region's ID is its lowest ``row_no``. The graph is built on cells rather than rows, so its
    size depends on the area covered and not on how often a station was sampled.
    """
    y = grid_cell_index("latitude", cells_per_degree)
    x = grid_cell_index("longitude", cells_per_degree)
    gridded_samples = filter_geolocated(samples).select(
        "row_no",
        "sample_id",
        (y * _ROW_STRIDE + x).alias("node"),
        (
            F.floor(y / _PARTITION_SIDE) * _ROW_STRIDE + F.floor(x / _PARTITION_SIDE)
        ).alias("part"),
    )
    cells = checkpoint(
        gridded_samples.groupBy("node", "part").agg(
            F.min("row_no").alias("first_row"), F.count("*").alias("samples")
        )
    )
    neighbour_offsets = F.lit([1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1])
    edges = (
        cells.select(
            "part",
            F.col("node").alias("src"),
            F.explode(neighbour_offsets).alias("step"),
        )
        .selectExpr("part", "src", "src + step AS dst")
        .join(cells.selectExpr("node AS dst"), "dst", "left_semi")
    )
    labelled_cells = cells.join(connected_components_by_part(edges), "node", "left")
    labelled_cells = checkpoint(
        labelled_cells.withColumn("component", F.coalesce("component", "node"))
    )
    region_stats = labelled_cells.groupBy("component").agg(
        F.min("first_row").alias("region_id"),
        F.count("*").alias("region_squares"),
        F.sum("samples").alias("region_samples"),
    )
    cell_regions = lookup_join(
        labelled_cells.select("node", "component"), region_stats, "component"
    )
    return lookup_join(gridded_samples, cell_regions, "node").drop(
        "node", "part", "component"
    )
