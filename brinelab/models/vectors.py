"""Feature vectors for Spark ML estimators."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sparse_vector(size: int, entries: str) -> Column:
    """Build a sparse vector from a sorted array of (``dimension``, ``weight``) without leaving the JVM."""
    # The struct matches the VectorUDT schema but cannot be cast to it, so round-trip through JSON.
    struct_sql = f"struct(0Y AS type, {size} AS size, {entries}.dimension AS indices, {entries}.weight AS values)"
    as_json = F.to_json(F.struct(F.expr(struct_sql).alias("vector")))
    return F.from_json(as_json, StructType().add("vector", VectorUDT()))["vector"]
