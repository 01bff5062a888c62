"""Compare the full pipeline on the complete tables with manually chained SQL and brute-force reference stages."""

from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq

from taxaspark.queries.runs import full_run_job
from taxaspark.sources.datasets import TABLES
from tests import brute_force
from tests.support import STATEMENTS, assert_same_rows, run_sql, sql_rows


def copy_with_replaced_table(
    target_dir: Path, data_dir: str, table_name: str, statement: str
) -> str:
    """Mirror ``data_dir`` with symlinks, replacing one table with the result of a SQL statement."""
    target_dir.mkdir()
    for other_table in TABLES.keys() - {table_name}:
        (target_dir / f"{other_table}.parquet").symlink_to(
            f"{data_dir}/{other_table}.parquet"
        )
    run_sql(data_dir, f"COPY ({statement}) TO '{target_dir}/{table_name}.parquet'")
    return str(target_dir)


def test_full_run_job_matches_reference_implementation(spark, data_dir, tmp_path):
    requests_sql = f"""SELECT tax_id::VARCHAR AS tax_id, accession, scientificname AS species, gbif_usagekey, status
        FROM ({STATEMENTS["taxonomy_job"]})"""
    validated_dir = copy_with_replaced_table(
        tmp_path / "validated", data_dir, "gate_log", requests_sql
    )
    # Cleaning prefers the latest fetch, so give higher IDs earlier timestamps to break ties by lowest tax_id.
    records_sql = f"""SELECT * EXCLUDE (decimallatitude, decimallongitude, coordinateuncertaintyinmeters),
        COLUMNS('^(decimal|coordinate).*')::VARCHAR, to_timestamp(-tax_id::BIGINT) AS run_ts
        FROM ({STATEMENTS["occurrences_job"]})"""
    fetched_dir = copy_with_replaced_table(
        tmp_path / "fetched", validated_dir, "raw_occurrences", records_sql
    )

    raw_counts = dict(
        run_sql(fetched_dir, "SELECT tax_id, count(*) FROM raw_occurrences GROUP BY 1")[
            1
        ]
    )
    cleaned_rows = sql_rows(
        fetched_dir, "cleaned_records", "tax_id, file_name, lat, lon, uncertainty"
    )
    buffers = brute_force.group_by_key(
        (row[0], brute_force.buffer_ring(*row[2:])) for row in cleaned_rows
    )
    points = brute_force.group_by_key(
        (file_name, (lon, lat)) for _, file_name, lat, lon, _ in cleaned_rows
    )
    gtf_urls = dict(sql_rows(data_dir, "latest_annotation", "tax_id::VARCHAR, gtf_url"))
    raster = brute_force.Raster(
        pq.read_table(f"{data_dir}/climate_cells.parquet").to_pylist(), ["bio1"]
    )
    features = {
        row["feature_id"]: row
        for row in pq.read_table(f"{data_dir}/map_polygons.parquet").to_pylist()
    }
    regions = brute_force.build_layer(features, "ecoregion")

    expected = []
    for tax_id, accession, species, _, file_name, _ in sql_rows(
        validated_dir, "request_projection"
    ):
        temperatures = [
            value
            for ring in buffers[tax_id]
            if (value := raster.over(ring)[1]) is not None
        ]
        ecoregions = {
            features[key]["eco_name"]
            for ring in buffers[tax_id]
            for key in regions.met_by(ring)
        } - {None}
        counts = raw_counts.get(tax_id, 0), len(buffers[tax_id])
        habitat_stats = (
            fmean(temperatures) if temperatures else None,
            len(ecoregions),
            brute_force.range_km2(points[file_name]),
        )
        expected.append(
            (int(tax_id), accession, species, *counts, *habitat_stats, gtf_urls[tax_id])
        )
    assert_same_rows(full_run_job(spark, data_dir), expected)
