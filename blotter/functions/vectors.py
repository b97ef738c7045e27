"""Read sparse ML vectors without converting them to dense vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_vector_entries(vector_col: str) -> tuple[Column, Column]:
    """Return the ascending indices and the values of a sparse vector's stored entries."""
    vector_struct = F.unwrap_udt(F.col(vector_col))
    return vector_struct["indices"], vector_struct["values"]


def explode_vector(vector_col: str) -> Column:
    """Explode a sparse vector into one (``index``, ``value``) row per stored entry."""
    return F.inline(F.arrays_zip(*sparse_vector_entries(vector_col))).alias(
        "index", "value"
    )
