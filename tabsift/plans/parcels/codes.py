"""Encode parcel land use, zoning and region codes as features."""

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators.sparse_encoding import SparseEncoder
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import PARCELS, read_table

ENCODED_CODES = (
    "propertycountylandusecode",
    "propertyzoningdesc",
    "regionidcity",
    "regionidneighborhood",
    "regionidzip",
    "censustractandblock",
)


def parcel_codes_sparse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode six code columns, using sparse index arrays because of their high cardinality.

    ``reduced_indices`` drops each column's first category, as required for regression. Writes the
    index-to-category mapping as ``indicators`` and saves the ``encoder``.
    """
    output = JobOutput.open(spark, "parcel_codes_sparse", out_dir)
    parcels = read_table(spark, data_dir, PARCELS).select("parcelid", *ENCODED_CODES)
    encoder = SparseEncoder.fit(parcels, ENCODED_CODES)
    output.table("indicators", encoder.indicators())
    encoder.save(spark, output.path("encoder"))
    index_columns = "hot_indices", "reduced_indices"
    encoded = encoder.transform(parcels, *index_columns)
    return encoded.selectExpr(
        "parcelid", f"{encoder.n_indicators}L AS n_indicators", *index_columns
    )
