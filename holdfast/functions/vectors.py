"""JVM-native conversions between `pyspark.ml` vectors and array columns."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector. `indices` must be ascending and `values` must be finite.

    Parsing JSON is the only built-in way to construct a `VectorUDT` directly. `VectorAssembler`
    stores per-feature metadata in the schema, which does not scale to a million features.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema, {"mode": "FAILFAST"})["vector"]


def vector_entries(vector: Column | str) -> list[Column]:
    """Extract `size`, `indices` and `values` columns from a sparse or dense vector."""
    fields = unwrap_udt(vector)
    dense_indices = transform(fields["values"], lambda _, index: index)
    return [
        coalesce(fields["size"], F.size(fields["values"])).alias("size"),
        coalesce(fields["indices"], dense_indices).alias("indices"),
        fields["values"].alias("values"),
    ]
