"""A small synthetic dataset whose expected results can be computed by hand.

Taxa 1 and 2 are a species and its subspecies, 3 has no occurrence records, 4 has no lineage document, 5 has no
assembly, 6 has no accession and 7 has a pending annotation.
"""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from taxaspark.sources.datasets import TABLES
from tests.support import arrow_table, box, table, utc

NAMES = {
    1: "Aba cede",
    2: "Aba cede fina",
    3: "Aba rara",
    4: "Bea nova",
    6: "Cea marina",
    7: "Dea tarda",
}


def entry(tax_id: int) -> dict:
    assembly = {
        "accession": None if tax_id == 6 else f"G{tax_id}.1",
        "species": NAMES.get(tax_id),
        "annotation": {"gtf": f"https://files.example/{tax_id}.gtf.gz"},
    }
    status = "Pending" if tax_id == 7 else "Done"
    return {
        "tax_id": tax_id,
        "annotation_complete": status,
        "annotation": [] if tax_id == 5 else [assembly],
    }


def version(
    gbifid: str, taxon_key: int, lat: float, lon: float, month: int = 1, **overrides
) -> dict:
    return {
        "gbifid": gbifid,
        "lastinterpreted": utc(2025, month, 1),
        "taxonkey": taxon_key,
        "specieskey": 101 if taxon_key == 102 else taxon_key,
        "occurrencestatus": "PRESENT",
        "basisofrecord": "PRESERVED_SPECIMEN",
        "hascoordinate": True,
        "hasgeospatialissue": False,
        "decimallatitude": lat,
        "decimallongitude": lon,
        "coordinateuncertaintyinmeters": 1000.0,
        "datasetkey": "museum",
        "gadm": {"level0": {"name": "Île", "gid": "X"}},
    } | overrides


def make_feature(
    feature_id: int, layer: str, vertices: list[tuple], name: str | None = None
) -> dict:
    ring = [{"lon": lon, "lat": lat} for lon, lat in [*vertices, vertices[0]]]
    return {
        "feature_id": feature_id,
        "layer": layer,
        "realm": name and "Realm",
        "eco_name": name,
        "rings": [ring],
    }


CATALOG = [entry(tax_id) for tax_id in range(1, 8)]

ROWS = {
    "genome_catalog": CATALOG,
    "taxon_xml": [
        (tax_id, f'<set><taxon scientificName="{name}"><lineage/></taxon></set>')
        for tax_id, name in NAMES.items()
        if tax_id != 4
    ],
    "name_backbone": [
        {"usagekey": 100 + tax_id, "canonicalname": name, "taxonrank": "SPECIES"}
        for tax_id, name in NAMES.items()
    ],
    "occurrence_export": [
        version("1", 101, 10, 10),
        version("2", 101, 10, 11),
        version("3", 101, 11, 11),
        version("4", 102, 11, 10),
        version("5", 101, 12, 12),
        version("5", 101, 12, 12, month=2, occurrencestatus="ABSENT"),
        version("6", 106, -40, -40),
    ],
    "map_polygons": [
        make_feature(1, "land", box(5, 5, 15, 15)),
        make_feature(2, "ecoregion", box(5, 5, 10.5, 15), "West"),
        make_feature(3, "ecoregion", box(10.5, 5, 15, 15), "East"),
    ],
    "country_points": [("X", 14, 14)],
    "climate_cells": [
        {"cell_row": 80 * 120, "cell_col": 190 * 120, "bio1": 2931.5},
        {"cell_row": 79 * 120, "cell_col": 191 * 120, "bio1": 2831.5},
    ],
}


def make_dataframe(spark: SparkSession, table_name: str) -> DataFrame:
    return table(spark, TABLES[table_name], ROWS.get(table_name, []))


def write(output_dir: Path, rows_by_table: dict[str, list] = ROWS) -> dict[str, str]:
    """Write all tables as Parquet and return their paths by table name."""
    for name, schema in TABLES.items():
        (output_dir / f"{name}.parquet").mkdir()
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet/part-0.parquet",
        )
    return {name: str(output_dir / f"{name}.parquet") for name in TABLES}
