import csv
import random
from pathlib import Path

import pytest

from taxaspark import schemas
from taxaspark.operators import catalog, lineage, name_matching
from taxaspark.plans import taxonomy
from taxaspark.plans.provenance import run_provenance
from taxaspark.sources.tables import Table
from tests import brute_force, world
from tests.support import assert_same_rows, read_json_lines, collect_rows, table, utc


def test_lineage_enrichment_handles_valid_malformed_and_missing_xml(spark):
    # The malformed documents are synthetic test data.
    ranks = '<taxon rank="genus" scientificName="A"/><taxon rank="genus" scientificName="B"/><taxon rank="Genus"/>'
    cases = [
        (
            f'<any><taxon scientificName=" A &amp; &#215; "><lineage>{ranks}</lineage></taxon></any>',
            " A & × ",
            "B",
            None,
            None,
        ),
        (
            f'<r><taxon scientificName="x"><lineage/><lineage>{ranks}</lineage></taxon><taxon/></r>',
            "x",
            None,
            None,
            None,
        ),
        ('<r><taxon scientificname="x"/></r>', None, None, None, lineage.NO_LINEAGE),
        (
            '<r><TAXON scientificName="x"/><b><taxon/></b></r>',
            None,
            None,
            lineage.NO_TAXON,
            None,
        ),
        (
            '<r><taxon scientificName="x"/></r> trailing',
            None,
            None,
            lineage.NO_DOCUMENT,
            None,
        ),
        ('<r><taxon scientificName="x"', None, None, lineage.NO_DOCUMENT, None),
        ("", None, None, lineage.NO_DOCUMENT, None),
        (None, None, None, lineage.NO_DOCUMENT, None),
    ]
    documents_df = table(
        spark,
        schemas.TAXON_XML,
        [(tax_id, case[0]) for tax_id, case in enumerate(cases)],
    )
    expected = [(str(tax_id), *case[1:]) for tax_id, case in enumerate(cases)]
    expected += [expected[0], ("00", None, None, lineage.NO_DOCUMENT, None)]
    expected += [
        (blank_id, None, None, lineage.NO_TAX_ID, None) for blank_id in ("", None)
    ]
    enriched_df = lineage.enrich_with_lineage(
        table(spark, "tax_id string", [row[:1] for row in expected]), documents_df
    )
    assert_same_rows(
        enriched_df.select(
            "tax_id", "scientificname", "genus", "ena_error", "ena_warning"
        ),
        expected,
    )


def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(8)
    canonical_names = {
        "".join(rng.choices("abë𝔞 ", k=rng.choice([0, 1, 2, 3, 5, 7, 8, 9, 17, 26])))
        for _ in range(220)
    }

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "ë"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    names = {add_typos(name) for name in sorted(canonical_names) * 4} - {""}
    expected = [
        (name, candidate, distance)
        for name in names
        for candidate in canonical_names
        if abs(len(name) - len(candidate)) <= 2
        and (distance := brute_force.edit_distance(name, candidate)) <= 2
    ]
    matches_df = name_matching.find_fuzzy_matches(
        table(spark, "scientificname string", zip(names)),
        table(spark, "canonicalname string", zip(canonical_names)),
    )
    assert_same_rows(matches_df, expected)


def test_backbone_match_uses_first_matching_rule(spark):
    usages = [
        (9, "Aba cede", "SPECIES"),
        (4, "Aba cede", "SUBSPECIES"),
        (7, "Aba code", "SPECIES"),
        (1, "Aba", "GENUS"),
    ]
    backbone_df = table(
        spark,
        schemas.BACKBONE,
        [dict(zip(("usagekey", "canonicalname", "taxonrank"), row)) for row in usages],
    )
    expected = [
        ("Aba cede", "EXACT", 100, 4),
        ("Aba cide", "FUZZY", 96, 7),
        ("Aba cedeus", "FUZZY", 92, 9),
        ("Aba longissima", "HIGHERRANK", 90, 1),
        ("Aba", "HIGHERRANK", 90, 1),
        ("aba cede", "NONE", 0, None),
    ]
    names_df = table(
        spark,
        "scientificname string",
        [row[:1] for row in expected] * 2 + [("",), (None,)],
    )
    matches_df = name_matching.match_to_backbone(names_df, backbone_df)
    assert_same_rows(
        matches_df.select(
            "scientificname", "gbif_matchtype", "gbif_confidence", "gbif_usagekey"
        ),
        expected,
    )


def test_routes_recorded_gbif_match_responses(spark):
    expected = [
        ("a", "FUZZY", 95, None, "validated"),
        ("a", "EXACT", 10, None, "validated"),
        ("a", None, None, None, "validated"),
        ("a", "FUZZY", 94, 5, "to_check"),
        ("a", "FUZZY", None, 5, "to_check"),
        ("a", "HIGHERRANK", 99, 5, "to_check"),
        ("", None, None, 5, "to_check"),
    ]
    schema = "scientificname string, gbif_matchtype string, gbif_confidence long, gbif_acceptedusagekey long"
    assert_same_rows(
        name_matching.route_name_matches(
            table(spark, schema, [(*row[:3], 5) for row in expected])
        ),
        expected,
    )


@pytest.mark.parametrize(
    "pages, ids", [(1, [1, 2]), (2, [1, 2, 3, 4]), (0, [1, 2, 3, 4, 5, 6])]
)
def test_catalog_pagination(spark, pages, ids):
    entries_df = catalog.limit_and_number_entries(
        catalog.filter_ready_entries(
            table(spark, schemas.CATALOG, world.CATALOG[::-1])
        ),
        2,
        pages,
    )
    assert_same_rows(entries_df.select("tax_id", "entry_no"), zip(ids, ids))


def test_restarted_run_is_idempotent_and_next_run_is_empty(
    spark, tmp_path, monkeypatch
):
    sources = [
        world.make_dataframe(spark, name)
        for name in ("genome_catalog", "taxon_xml", "name_backbone")
    ]
    outputs = taxonomy.TaxonomyOutputs(
        *(str(tmp_path / name) for name in ("lists", "taxonomy", "gate"))
    )
    with pytest.raises(ValueError, match="entry 5"):
        taxonomy.run_taxonomy(*sources, outputs, "first", strict=True)
    assert not list(tmp_path.iterdir())

    def simulate_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "gate_log_union", simulate_failure)
        taxonomy.run_taxonomy(*sources, outputs, "first")
    for _ in range(2):
        assert taxonomy.run_taxonomy(*sources, outputs, "first").counts == {
            "validated": 4,
            "to_check": 1,
            "set_aside": 1,
        }

    taxonomy_table = Table(outputs.table, schemas.TAXONOMY)
    assert sorted(collect_rows(taxonomy_table.read(spark), "tax_id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_rows(taxonomy_table.rejected.read(spark), "tax_id") == [(6,)]
    assert sorted(
        collect_rows(Table(outputs.gate, schemas.GATE_LOG).read(spark), "tax_id")
    ) == list(zip("12346"))
    (to_check_record,) = read_json_lines(tmp_path / "lists/taxonomy_tocheck.jsonl")
    assert (
        to_check_record["ena_error"],
        to_check_record["gbif_matchType"],
        to_check_record["class"],
    ) == ("Retry failed", None, None)
    assert read_json_lines(tmp_path / "lists/taxonomy_unannotated.jsonl") == [
        {"tax_id": 5}
    ]
    assert taxonomy.run_taxonomy(*sources, outputs, "second").rows.count() == 0


def test_report_is_sorted_counts_rows_and_preserves_special_characters(spark, tmp_path):
    species = ["b", ' a, "quoted" ', "b", None, "c"]
    log_rows = [
        {"species": name, "status": "to_check", "date_seen": utc(2025, 1, 1)}
        for name in species
    ]
    result, path = taxonomy.write_to_check_report(
        table(spark, schemas.GATE_LOG, log_rows), str(tmp_path)
    )
    part_files = sorted(Path(path).glob("part-*"))
    written_species = [
        row["species"]
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert written_species == [' a, "quoted" ', "b", "c"]
    assert result.counts == {"rows": 3}


def test_provenance_counts_invalid_and_unmatched_records(spark, tmp_path):
    requests = [
        {"tax_id": tax_id, "accession": "", "gbif_usagekey": 0}
        for tax_id in ("1", "5", "6", "99", "", None)
    ]
    validated_df = table(spark, schemas.GATE_LOG, requests)
    catalog_df = world.make_dataframe(spark, "genome_catalog")
    result = run_provenance(
        validated_df,
        catalog_df,
        str(tmp_path / "links"),
        str(tmp_path / "table"),
        "run",
        "p/",
    )
    assert result.counts == {
        "links": 2,
        "set_aside": 1,
        "bad_tax_id": 2,
        "missing_annotation": 1,
    }
    links = [
        (line["accession"], line["portal_url"], line["gbif_url"])
        for line in read_json_lines(tmp_path / "links")
    ]
    assert_same_rows(links, [("G1.1", "p/1", None), (None, "p/6", None)])
