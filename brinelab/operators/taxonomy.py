"""Matching of species names against a checklist of scientific names and its taxonomic hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.functions.text import normalise_name
from brinelab.operators.joins import lookup_join
from brinelab.operators.ranking import first_per_group
from brinelab.operators.statistics import count_by_species
from brinelab.scratch import checkpoint

TAXON_MAP_SCHEMA = "species string, status string, taxon_key bigint, accepted_name string, taxon_rank string"


def reconcile_species(samples: DataFrame, checklist: DataFrame) -> DataFrame:
    """Map each distinct species to its taxon, with a status of ``matched``, ``unmatched`` or ``blank``."""
    status = (
        F.when(F.col("name") == "", "blank")
        .when(F.isnull("taxon_key"), "unmatched")
        .otherwise("matched")
    )
    return (
        _normalise_sample_names(samples)
        .join(_deduplicate_checklist_names(checklist), "name", "left")
        .select(
            "species",
            status.alias("status"),
            "taxon_key",
            "accepted_name",
            "taxon_rank",
        )
    )


def taxon_map_coverage(
    samples: DataFrame, taxon_map: DataFrame, min_coverage: float
) -> DataFrame:
    """Check a saved taxon map (``key``, JSON ``value``) for coverage of each distinct species, by exact match.

    The ``status`` is ``absent`` if there is no entry, ``error`` for a failed lookup, ``blank`` if there was no name
    to look up, and ``matched`` otherwise. ``mapped_share`` is the fraction of species that have an entry.
    """
    json_keys = F.json_object_keys("value")
    status = (
        F.when(F.coalesce(F.array_size(json_keys), F.lit(0)) == 0, "absent")
        .when(F.array_contains(json_keys, "error"), "error")
        .when(F.array_contains(json_keys, "match"), "blank")
        .otherwise("matched")
    )
    taxon = F.when(
        F.col("status") == "matched",
        F.from_json("value", "taxon_key bigint, accepted_name string"),
    )
    unique_entries = taxon_map.groupBy(F.col("key").alias("species")).agg(
        F.max("value").alias("value")
    )
    species = (
        count_by_species(samples)
        .join(unique_entries, "species", "left")
        .withColumn("status", status)
    )
    species = checkpoint(
        species.withColumn("taxon", taxon).select("species", "status", "taxon.*")
    )
    coverage = species.agg(F.avg((F.col("status") != "absent").cast("int"))).scalar()
    return species.withColumn("mapped_share", coverage).withColumn(
        "passed", F.col("mapped_share") >= min_coverage
    )


def suggest_names(
    samples: DataFrame, checklist: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each unmatched species to the closest checklist name within ``max_distance`` edits, if any.

    If a name is split into ``max_distance + 1`` segments, at least one is unchanged by the edits, apart from a
    bounded shift. An equi-join on segments therefore finds every candidate, and the Levenshtein distance is
    computed only for those pairs (Pass-Join; Li et al., 2011).
    """
    taxa = checklist.select(
        "taxon_key",
        "taxon_name",
        "accepted_name",
        normalise_name("taxon_name").alias("name"),
    )
    unmatched = (
        _normalise_sample_names(samples)
        .filter("name != ''")
        .join(taxa, "name", "left_anti")
    )
    unmatched = checkpoint(unmatched.selectExpr("species", "name AS spelling"))

    num_segments = max_distance + 1
    segments = taxa.selectExpr(
        "*",
        "length(name) AS length",
        f"explode(sequence(0, {max_distance:d})) AS piece_no",
    )
    segments = segments.withColumn(
        "piece", _name_segment("name", F.lit(0), num_segments)
    )
    # Prune the probes: some unchanged segment always has no more edits than segments on each side of it.
    probe_structs = [
        f"struct({length_diff} AS growth, {segment_no} AS piece_no, {shift} AS shift)"
        for length_diff in range(-max_distance, num_segments)
        for segment_no in range(num_segments)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_distance - segment_no
    ]
    probes = (
        unmatched.selectExpr("*", f"inline(array({', '.join(probe_structs)}))")
        .withColumn("length", F.length("spelling") - F.col("growth"))
        .withColumn("piece", _name_segment("spelling", F.col("shift"), num_segments))
    )
    matches = (
        probes.join(segments, ["length", "piece_no", "piece"])
        .withColumn("distance", F.levenshtein("spelling", "name", max_distance))
        .filter("distance >= 0")
        .select("species", "taxon_key", "taxon_name", "accepted_name", "distance")
    )
    best_matches = first_per_group(matches, ["species"], ["distance", "taxon_key"])
    return unmatched.select("species").join(best_matches, "species", "left")


def build_lineages(checklist: DataFrame) -> DataFrame:
    """Build each taxon's ``lineage``: its own key followed by the keys of all its ancestors.

    Uses pointer jumping: each iteration appends the next ancestor's partial lineage, doubling the depth reached.
    Traversal stops at an unknown parent or a cycle.
    """
    lineages = checklist.selectExpr(
        "taxon_key", "array(taxon_key) AS lineage", "parent_key AS next_key"
    )
    while True:
        ancestors = lineages.toDF("next_key", "further", "after")
        lineages = checkpoint(
            lookup_join(lineages, ancestors, "next_key")
            .selectExpr(
                "taxon_key",
                "coalesce(array_union(lineage, further), lineage) AS lineage",
                "after",
            )
            .selectExpr(
                "taxon_key",
                "lineage",
                "IF(array_contains(lineage, after), NULL, after) AS next_key",
            )
        )
        if lineages.filter("next_key IS NOT NULL").isEmpty():
            return lineages.drop("next_key")


def lineage_counts(samples: DataFrame, checklist: DataFrame) -> DataFrame:
    """Count each taxon's directly matched samples, and roll up the samples and sampled taxa in its subtree."""
    direct_counts = (
        _normalise_sample_names(samples)
        .join(_deduplicate_checklist_names(checklist), "name")
        .groupBy("taxon_key")
        .agg(F.sum("samples").alias("samples"))
    )
    totals = (
        direct_counts.join(build_lineages(checklist), "taxon_key")
        .select("samples", F.posexplode("lineage").alias("height", "taxon_key"))
        .groupBy("taxon_key")
        .agg(
            F.expr("sum(IF(height = 0, samples, 0)) AS direct_samples"),
            F.sum("samples").alias("total_samples"),
            F.count("*").alias("sampled_taxa"),
        )
    )
    return checklist.select("taxon_key", "taxon_name", "taxon_rank").join(
        totals, "taxon_key"
    )


def _normalise_sample_names(samples: DataFrame) -> DataFrame:
    return count_by_species(samples).withColumn("name", normalise_name("species"))


def _deduplicate_checklist_names(checklist: DataFrame) -> DataFrame:
    """Deduplicate the checklist by normalised name, keeping the lowest taxon key and dropping blank names."""
    normalised = checklist.withColumn("name", normalise_name("taxon_name")).filter(
        "name != ''"
    )
    return first_per_group(normalised, ["name"], ["taxon_key"])


def _name_segment(column: str, shift: Column, num_segments: int) -> Column:
    """Extract segment ``piece_no`` of ``column``, using the bounds for a name of ``length`` offset by ``shift``."""
    start, end = [
        F.expr(f"int(length * (piece_no + {offset}) DIV {num_segments:d})")
        for offset in (0, 1)
    ]
    return F.substring(column, start + shift + 1, end - start)
