"""Lookup table mapping region codes to product types."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays

from cellarbook.sources.tables import TYPE_LABELS

log = logging.getLogger(__name__)

# The shop's standard region codes and their product types.
STANDARD_LABELS = {
    "RH": "Rhône",
    "BU": "Burgundy",
    "BJ": "Beaujolais",
    "CS": "Côtes de Saint-Emilion",
    "CM": "Médoc",
    "CB": "Bordeaux",
    "FC": "France Country",
    "SP": "Spain",
    "IT": "Italy",
    "US": "USA",
    "AU": "Australia",
    "SA": "South Africa",
    "AR": "Argentina",
    "CE": "Chile",
    "PW": "Portugal",
    "GE": "Germany",
    "HU": "Hungary",
    "BG": "Bulgaria",
    "MD": "Moldova",
    "SL": "Slovenia",
    "TU": "Turkey",
    "LO": "Loire",
    "SG": "Sparkling",
    "SH": "Sherry",
    "PN": "Port",
    "BW": "Sweet Wine",
    "EN": "English",
    "NZ": "New Zealand",
    "AL": "Alsace",
    "AA": "Austria",
    "GR": "Greece",
    "OC": "Mixed Cases",
    "MX": "Mixed Cases",
    "XC": "Food Hamper",
    "WC": "Mixed Cases",
    "LC": "Mixed Cases",
}


def read_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table from ``data_dir``, falling back to ``STANDARD_LABELS`` if it doesn't exist."""
    if TYPE_LABELS.exists(spark, data_dir):
        return TYPE_LABELS.read(spark, data_dir)
    log.warning(
        "%s has no %s table; using the standard product types",
        data_dir,
        TYPE_LABELS.name,
    )
    label_map = map_from_arrays(
        lit(list(STANDARD_LABELS)), lit(list(STANDARD_LABELS.values()))
    )
    return spark.range(1).select(explode(label_map).alias("region_code", "label"))
