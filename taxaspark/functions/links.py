"""Source URL columns for a taxon."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

PORTAL_BASE_URL = "https://portal.example/data_portal/"
NAMES_BASE_URL = "https://names.example/species/"


def source_urls(
    tax_id: Column,
    usage_key: Column,
    portal_base: str = PORTAL_BASE_URL,
    names_base: str = NAMES_BASE_URL,
) -> dict[str, Column]:
    """Build the ``portal_url`` and ``gbif_url`` columns. ``gbif_url`` is null if the usage key is 0 (no match)."""
    return {
        "portal_url": concat(lit(portal_base), tax_id.cast("string")),
        "gbif_url": when(
            usage_key != 0, concat(lit(names_base), usage_key.cast("string"))
        ),
    }
