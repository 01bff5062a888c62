import gzip
import io
import itertools
import math
import random

import pytest

from taxaspark import schemas
from taxaspark.operators import genes
from taxaspark.operators.genome_similarity import (
    find_candidate_pairs,
    find_similar_genomes,
)
from taxaspark.plans.genes import run_gtf_ingest, run_gtf_load, get_status_table
from taxaspark.queries.genes import approx_similar_genomes
from taxaspark.sources import gene_files
from taxaspark.sources.tables import Table
from tests import world
from tests.support import (
    assert_same_rows,
    read_json_lines,
    collect_rows,
    sql_rows,
    table,
)


def line(attributes: str, record_type: str = "gene") -> str:
    return f"1\tsource\t{record_type}\t1\t9\t.\t+\t.\t{attributes}"


def test_parses_attributes_and_skips_comments_and_invalid_lines(spark):
    expected_by_line = {
        line('gene_id "G1"; tag "a"; tag "b"; gene_name "x y"; exon_number 2;'): (
            "G1",
            "b",
            None,
            "2",
        ),
        " \t"
        + line('gene_id\xa0 "G2" ;tag "";Gene_name "x"')
        + "\ttag tenth;\r": ("G2", "", None, None),
        line('gene_name "a;tag b"; tag "c" d'): (None, "b", "a", None),
        line("unknown 1"): (None,) * 4,
    }
    skipped_lines = [
        "",
        " ",
        "#" + line('gene_id "G3"'),
        line(""),
        line('gene_id "G4"').removeprefix("1"),
    ]
    parsed_df = genes.parse_gene_rows(
        table(
            spark,
            "accession string, line_text string",
            [("A", text) for text in [*expected_by_line, *skipped_lines]],
        )
    )
    assert parsed_df.columns == schemas.GENES.names
    assert_same_rows(
        parsed_df.select("gene_id", "tag", "gene_name", "exon_number"),
        expected_by_line.values(),
    )


def test_load_reports_status_per_file_and_valid_files_replace_partial_loads(
    spark, tmp_path, monkeypatch
):
    # The corrupt files are synthetic test data.
    large_gtf = "".join(line(f'gene_id "G{i}";') + "\n" for i in range(60_000)).encode()
    two_row_gz = gzip.compress(f"{line('gene_id 1')}\n{line('gene_id 2')}".encode())
    table_path = str(tmp_path / "genes")
    status_path = tmp_path / "status.jsonl"

    def load_files(run_id, **contents):
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        manifest_rows = [
            (name, str(tmp_path / str(name)))
            for name in [*contents, "good", "missing", None]
        ]
        manifest_df = table(spark, "accession string, gtf_path string", manifest_rows)
        status_df = run_gtf_load(manifest_df, table_path, str(status_path), run_id).rows
        assert len(read_json_lines(status_path)) == len(manifest_rows)
        return {
            row[0]: row[1:]
            for row in collect_rows(
                status_df, "accession", "action", "status", "n_rows"
            )
        }

    valid_gtf = (
        line("gene_id 1").encode() + b"\n" + line("gene_id \xff").encode("latin-1")
    )
    first_statuses = load_files(
        "first",
        good=gzip.compress(valid_gtf[:9]) + gzip.compress(valid_gtf[9:]),
        comments=gzip.compress(b"#!build\n"),
        nothing=b"",
        cut=gzip.compress(large_gtf)[:40_000],
        junk=two_row_gz + b"junk",
        checksum=two_row_gz[:-8] + bytes(8),
        plain=large_gtf,
    )
    assert (
        first_statuses["cut"][:2] == ("loaded", "FAILED")
        and 1000 < first_statuses.pop("cut")[2] < 60_000
    )
    common_failures = {"missing": ("loaded", "FAILED", 0), None: (None, "FAILED", 0)}
    assert first_statuses == common_failures | {
        "good": ("loaded", "SUCCESS", 1),
        "plain": ("loaded", "FAILED", 0),
        **dict.fromkeys(["comments", "nothing"], ("loaded", "EMPTY", 0)),
        **dict.fromkeys(["junk", "checksum"], ("loaded", "FAILED", 1)),
    }

    updates = {
        "good": b"broken",
        "cut": gzip.compress(large_gtf),
        "junk": b"",
        "checksum": b"broken",
        "plain": two_row_gz,
    }
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("taxaspark.plans.genes.together", None)
        load_files("second", **updates)
    assert load_files("second", **updates) == common_failures | {
        "good": ("skipped", "SUCCESS", 1),
        "cut": ("replaced", "SUCCESS", 60_000),
        "junk": ("loaded", "EMPTY", 0),
        "checksum": ("kept", "FAILED", 1),
        "plain": ("loaded", "SUCCESS", 2),
    }
    assert Table(table_path, schemas.GENES).read(spark).count() == 60_004
    assert get_status_table(table_path).read(spark).count() == 10 + 8


def test_corrupt_files_share_a_load_partition_and_are_replaced_individually(
    spark, tmp_path
):
    table_path = tmp_path / "genes"

    def load_files(run_id, contents):
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        rows = [(name, str(tmp_path / name)) for name in contents]
        run_gtf_load(
            table(spark, "accession string, gtf_path string", rows),
            str(table_path),
            f"{table_path}.jsonl",
            run_id,
        )

    old_gz, new_gz = (
        gzip.compress(line(f"gene_id {name}").encode() + b"\n")
        for name in ("old", "new")
    )
    # The corrupt files are synthetic test data.
    load_files("first", {f"A{n}": old_gz + b"junk" for n in range(12)})
    load_files("second", {"A0": new_gz, "A1": b""})
    assert len(list(table_path.glob("load_id=*"))) == 1
    stored_df = (
        Table(str(table_path), schemas.GENES).read(spark).select("accession", "gene_id")
    )
    assert_same_rows(
        stored_df, [("A0", "new"), *((f"A{n}", "old") for n in range(2, 12))]
    )


def test_ingest_stages_files_once_and_lists_only_new_downloads_in_manifest(
    spark, tmp_path
):
    mirror = tmp_path / "mirror"
    staging = tmp_path / "staging area"
    for folder, name, content in (
        (mirror, "G1.1", b"one"),
        (mirror, "G2.1", b"new"),
        (staging, "G2.1", b"old"),
    ):
        folder.mkdir(exist_ok=True)
        (folder / f"{name}.gtf.gz").write_bytes(content)
    taxa_df = table(spark, "tax_id string", zip("112356"))
    catalog_df = world.make_dataframe(spark, "genome_catalog")

    result = run_gtf_ingest(
        taxa_df,
        catalog_df,
        str(staging),
        str(tmp_path / "out"),
        str(mirror),
        retry_wait_seconds=0,
    )
    assert dict(collect_rows(result.rows, "tax_id", "status")) == {
        1: "DOWNLOADED",
        2: "ALREADY_EXISTS",
        3: "FAILED",
        6: "NO_URL",
    }
    assert {file.name: file.read_bytes() for file in staging.iterdir()} == {
        "G1.1.gtf.gz": b"one",
        "G2.1.gtf.gz": b"old",
    }
    assert [
        entry["accession"]
        for entry in read_json_lines(tmp_path / "out/gtf_manifest.jsonl")
    ] == ["G1.1"]

    run_gtf_ingest(
        taxa_df,
        catalog_df,
        str(staging),
        str(tmp_path / "out"),
        str(mirror),
        True,
        retry_wait_seconds=0,
    )
    assert len(read_json_lines(tmp_path / "out/gtf_manifest.jsonl")) == 2


class FakeResponse(io.BytesIO):
    """Fake HTTP response; ``length`` is the number of bytes the server declared but did not send."""

    def __init__(self, content: bytes, length: int):
        super().__init__(content)
        self.length = length


def test_truncated_download_is_retried_and_never_staged(tmp_path, monkeypatch):
    responses = [FakeResponse(b"pa", 2) for _ in range(5)] + [FakeResponse(b"full", 0)]
    monkeypatch.setattr("urllib.request.urlopen", lambda url, timeout: responses.pop(0))
    target = tmp_path / "G1.gtf.gz"
    assert not gene_files.copy_file("https://files.example/1", str(target), True, 0)
    assert (len(responses), list(tmp_path.iterdir())) == (3, [])
    assert gene_files.copy_file("https://files.example/1", str(target), True, 0)
    assert target.read_bytes() == b"full"
    assert not gene_files.copy_file(
        f"file://{target}", str(tmp_path / "G2.gtf.gz"), True, 0
    )


def assert_high_recall(actual_pairs, true_pairs):
    missing = set(true_pairs) - set(actual_pairs)
    assert len(actual_pairs) == len(set(actual_pairs)) and set(actual_pairs) <= set(
        true_pairs
    )
    assert len(missing) <= math.ceil(len(true_pairs) / 50) and all(
        pair[-1] < 1 for pair in missing
    )


def test_similar_genomes_with_duplicate_gene_sets_and_a_gene_shared_by_all(spark):
    rng = random.Random(9)
    gene_sets = {
        f"R{n:03}": {
            "actin",
            *(f"g{n % 6}-{i}" for i in rng.sample(range(12), rng.randint(2, 10))),
        }
        for n in range(150)
    }
    gene_sets |= {f"C{n:03}": gene_sets["R000"] | {"x", "y"} for n in range(60)}
    rows = [
        (accession, "gene", name_variant)
        for accession, gene_names in gene_sets.items()
        for gene_name in gene_names
        for name_variant in (gene_name, gene_name.upper(), "", None)
    ]
    true_pairs = [
        (a, b, len(gene_sets[a] & gene_sets[b]), jaccard)
        for a, b in itertools.combinations(
            sorted(name for name in gene_sets if len(gene_sets[name]) >= 5), 2
        )
        if (
            jaccard := len(gene_sets[a] & gene_sets[b])
            / len(gene_sets[a] | gene_sets[b])
        )
        >= 0.5
    ]
    pairs_df = find_similar_genomes(
        table(spark, "accession string, record_type string, gene_name string", rows)
    )
    assert_high_recall(collect_rows(pairs_df), true_pairs)


def test_genomes_with_one_third_jaccard_similarity_are_rarely_candidates(spark):
    genomes = [
        (f"G{n}", [f"{prefix}-{i}" for prefix in ("core", n) for i in range(100)])
        for n in range(60)
    ]
    assert (
        find_candidate_pairs(
            table(spark, "accession string, names array<string>", genomes)
        ).count()
        < 60
    )


def test_approx_similar_genomes_query(spark, data_dir):
    assert_high_recall(
        collect_rows(approx_similar_genomes(spark, data_dir)),
        sql_rows(data_dir, "similar_gene_sets"),
    )
