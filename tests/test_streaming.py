import math
import re

import pytest
from pyspark.errors import StreamingQueryException

from taxaspark import schemas
from taxaspark.operators.cleaning import CleaningRules
from taxaspark.plans import incremental
from taxaspark.queries.streams import stream_taxonomy_gate
from taxaspark.sources.species_files import species_file_stream
from taxaspark.streaming import jobs, store
from taxaspark.streaming.arrivals import read_file_stream
from taxaspark.streaming.store import StreamStore
from tests import world
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_rows,
    sql_rows,
    table,
    utc,
    write_lines,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends a Parquet file to the landing directory and streams it, one file per batch."""

    def append_and_stream(schema, *rows):
        table(spark, schema, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        return read_file_stream(
            spark, str(tmp_path / "landing"), schema, files_per_batch=1
        )

    return append_and_stream


@pytest.fixture
def kept(tmp_path):
    return StreamStore(str(tmp_path / "store"))


def fail_after_next_write(patch, module, writer_name="append_changes"):
    """Make a stream fail after writing a batch but before committing it to the checkpoint."""
    original_append = getattr(module, writer_name)

    def append_and_fail(*args):
        original_append(*args)
        raise InterruptedError

    patch.setattr(module, writer_name, append_and_fail)


def test_redelivered_and_late_versions_count_once_across_restarts(land, kept):
    new = world.version("1", 101, 1, 1, month=9, occurrencestatus="ABSENT")
    old = world.version("1", 101, 1, 1)
    jobs.record_history(land(schemas.OCCURRENCE_EXPORT, new, new), kept)
    history_df = jobs.record_history(land(schemas.OCCURRENCE_EXPORT, old, new), kept)
    assert_same_rows(
        jobs.summarize_history(history_df),
        [("1", 2, utc(2025, 1, 1), utc(2025, 9, 1), False, True)],
    )


def test_replayed_batch_is_not_counted_twice(land, kept, monkeypatch):
    row = world.version("1", 101, 1, 1, month=9)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_next_write(patch, store)
        jobs.intake_windows(land(schemas.OCCURRENCE_EXPORT, row), kept)
    late_row = world.version("2", 101, 1, 1, hasgeospatialissue=True)
    weekly_df = jobs.intake_windows(
        land(schemas.OCCURRENCE_EXPORT, row, late_row), kept
    )
    assert_same_rows(
        weekly_df,
        [
            (utc(2025, 9, 1), "museum", 2, 2, 2, 0),
            (utc(2024, 12, 30), "museum", 1, 0, 0, 1),
        ],
    )


def test_climate_moments_resume_after_failure(land, kept, monkeypatch):
    def land_records(*values):
        return land(
            schemas.ANNOTATED,
            *(
                {"accession": "G1", schemas.CLIMATE: {"bio1": value}}
                for value in values
            ),
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_next_write(patch, store)
        jobs.climate_moments(land_records(1.0, 1.0, None), kept)
    assert collect_rows(
        jobs.climate_moments(land_records(5.0, 5.0, math.nan), kept)
    ) == [("G1", "bio1", 4, 3.0, 2.0, 1.0, 5.0)]


def test_gene_lines_are_loaded_exactly_once_after_failure(land, kept, monkeypatch):
    def land_lines(*gene_ids):
        return land(
            schemas.GENE_LINES,
            *(
                ("G1", 1, f"1\ts\tgene\t1\t9\t.\t+\t.\tgene_id {gene_id}")
                for gene_id in gene_ids
            ),
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_next_write(patch, store, "table_append")
        jobs.load_genes(land_lines("a", "a"), kept)
    assert sorted(
        collect_rows(jobs.load_genes(land_lines("b"), kept), "gene_id")
    ) == list(zip("aab"))


def test_ranges_update_from_stored_vertices_and_recover_from_failure(
    land, kept, monkeypatch
):
    def make_point(lon, lat, species="Aba cede"):
        return {"species": species, "decimallongitude": lon, "decimallatitude": lat}

    jobs.range_updates(
        land(
            schemas.ANNOTATED,
            make_point(0, 0),
            make_point(1, 0),
            make_point(5, 5, "Bea nova"),
        ),
        kept,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_next_write(patch, jobs)
        jobs.range_updates(
            land(schemas.ANNOTATED, make_point(1, 1), make_point(1, 1)), kept
        )
    ranges_df = jobs.range_updates(
        land(schemas.ANNOTATED, make_point(0, 1), make_point(0, 91)), kept
    )
    assert_same_rows(
        ranges_df.drop("corners"), [("Aba cede", 5, 12308.46), ("Bea nova", 1, None)]
    )


def test_lower_uncertainty_record_in_later_file_replaces_stored_record(
    spark, kept, tmp_path, monkeypatch
):
    rules = CleaningRules.build(
        world.make_dataframe(spark, "map_polygons").filter("layer = 'land'"),
        world.make_dataframe(spark, "country_points"),
    )
    for file_number, uncertainty, expected_gbifid in (
        (1, 3000, "1"),
        (2, "2000", "2"),
        (3, 2500, "2"),
    ):
        record = {
            "gbifID": file_number,
            "decimalLatitude": 10,
            "decimalLongitude": "10.0",
            "coordinateUncertaintyInMeters": uncertainty,
        }
        write_lines(
            tmp_path / f"landing/run_ts=2025010{file_number}T000000/occ_Aba_cede.jsonl",
            record,
        )
        stream_df = species_file_stream(spark, str(tmp_path / "landing"))
        if file_number == 2:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                fail_after_next_write(patch, incremental)
                jobs.clean_records(stream_df, rules, kept)
        cleaned_df = jobs.clean_records(stream_df, rules, kept)
        assert collect_rows(cleaned_df, "file_name", "gbifid") == [
            ("occ_Aba_cede.jsonl", expected_gbifid)
        ]
    assert not (tmp_path / "store/checkpoint/state").exists()
    best_records_df = incremental.BestRecordsTable(f"{kept.folder}/table").holders(
        cleaned_df, "next"
    )
    assert re.search(r"PartitionFilters: \[[^]]*bucket", executed_plan(best_records_df))


def test_cleaned_batch_is_written_once_and_duplicate_records_are_skipped(
    spark, land, kept, monkeypatch
):
    rules = CleaningRules.build(
        world.make_dataframe(spark, "map_polygons").filter("layer = 'land'"),
        world.make_dataframe(spark, "country_points"),
    )
    monkeypatch.setattr("taxaspark.workspace._store", None)
    record = dict(zip(schemas.LOCATION_COLUMNS, ("10", "10", "2000"))) | {
        "file_name": "occ_Aba_cede.jsonl",
        "gbifid": "1",
    }
    for _ in range(2):
        assert collect_rows(
            jobs.clean_records(land(schemas.RAW_OCCURRENCE, record), rules, kept),
            "gbifid",
        ) == [("1",)]
    assert spark.read.parquet(f"{kept.folder}/table").count() == 1


def test_gate_deduplicates_redelivered_taxa(spark, land, kept, tmp_path):
    land(schemas.CATALOG, world.entry(1), world.entry(1), world.entry(4))
    entries_df = land(schemas.CATALOG, world.entry(4), world.entry(2))
    lookups = world.make_dataframe(spark, "taxon_xml"), world.make_dataframe(
        spark, "name_backbone"
    )
    added_df = jobs.gate_taxa(entries_df, *lookups, str(tmp_path / "gate"), kept)
    assert_same_rows(
        added_df.select("tax_id", "status"),
        [("1", "validated"), ("2", "validated"), ("4", "to_check")],
    )


def test_stream_taxonomy_gate_query(spark, data_dir):
    added_df = stream_taxonomy_gate(spark, data_dir)
    columns = "tax_id::VARCHAR, accession, species, gbif_usagekey, gbif_matchtype, gbif_confidence, status"
    assert_same_rows(
        added_df.filter("date_seen IS NOT NULL").drop("date_seen"),
        sql_rows(data_dir, "taxonomy_job", columns),
    )
