"""Shared query inputs derived from a data directory."""

from pyspark.sql import DataFrame

from taxaspark import schemas
from taxaspark.operators.annotation import Layers
from taxaspark.operators.catalog import get_validated_taxa
from taxaspark.operators.cleaning import CleaningRules, clean
from taxaspark.sources.datasets import DataFolder
from taxaspark.sources.tables import Table, table_append

RUN_ID = "query"


def validated(data: DataFolder) -> DataFrame:
    """Return the gate log entries that passed validation."""
    return get_validated_taxa(data["gate_log"])


def copy_gate_log(data: DataFolder, path: str) -> str:
    """Seed a table at ``path`` with a copy of the gate log, leaving the source unchanged."""
    table_append(data["gate_log"], Table(path, schemas.GATE_LOG), "history")
    return path


def load_cleaning_rules(data: DataFolder) -> CleaningRules:
    """Build the default cleaning rules from the land polygons and country points in ``data``."""
    return CleaningRules.build(data.layer("land"), data["country_points"])


def cleaned(data: DataFolder) -> DataFrame:
    """Clean the raw records using the default rules."""
    return clean(data["raw_occurrences"], load_cleaning_rules(data))


def layers(data: DataFolder) -> Layers:
    """Load the climate raster and ecoregion layers."""
    return Layers(data["climate_cells"], data.layer("ecoregion"))
