"""Writes must be safe when tasks fail partway through, whether the task is retried or the job aborts."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error, when

from taxaspark import schemas
from taxaspark.sources import gene_files, species_files
from tests.support import assert_same_rows, table


def test_file_copied_by_failed_task_attempt_is_reported_as_downloaded(
    spark, tmp_path, monkeypatch
):
    original_copy_file = gene_files.copy_file

    def copy_then_fail_first_attempt(*args):
        succeeded = original_copy_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")
        return succeeded

    monkeypatch.setattr(gene_files, "copy_file", copy_then_fail_first_attempt)
    (tmp_path / "G1.gtf.gz").write_bytes(b"one")
    files_df = table(
        spark, "accession string, gtf_url string", [("G1", "https://files.example/1")]
    )
    staged_df = gene_files.gtf_stage_files(
        files_df, str(tmp_path / "staging"), str(tmp_path), retry_wait_seconds=0
    )
    assert_same_rows(staged_df.select("accession", "status"), [("G1", "DOWNLOADED")])


def test_aborted_write_leaves_small_and_skewed_species_partitions_intact(
    spark, tmp_path
):
    def make_records(version, n_hot, last_file="occ_Small.jsonl"):
        file_name = when(col("id") < n_hot, "occ_Hot.jsonl").when(
            col("id") < n_hot + 2, "occ_Small.jsonl"
        )
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in schemas.OCCURRENCE
        }
        return spark.range(n_hot + 3).withColumns(
            null_columns
            | {"species": lit(version), "file_name": file_name.otherwise(last_file)}
        )

    def assert_stored(version, n_hot):
        counts_df = (
            species_files.species_file_scan(spark, str(tmp_path))
            .groupBy("file_name", "species")
            .count()
        )
        assert_same_rows(
            counts_df,
            [("occ_Hot.jsonl", version, n_hot), ("occ_Small.jsonl", version, 3)],
        )

    species_files.species_partitioned_sink(make_records("old", 5), str(tmp_path))
    # One write fails before the shuffle; the other fails on an overlong directory name after other parts are staged.
    for last_file in (raise_error(lit("stop")), "z" * 300):
        with pytest.raises(Exception, match="stop|zzz"):
            species_files.species_partitioned_sink(
                make_records("lost", 100_001, last_file), str(tmp_path)
            )
        assert_stored("old", 5)
    for version, n_hot in (("grown", 100_001), ("shrunk", 3)):
        species_files.species_partitioned_sink(
            make_records(version, n_hot), str(tmp_path)
        )
        assert_stored(version, n_hot)
