"""Test connected components, hierarchy traversal and proximity search on edge cases absent from the datasets."""

import itertools
import math
import random
from collections import Counter

import pytest

from taxaspark import schemas
from taxaspark.operators import backbone, proximity, specimens
from taxaspark.operators.components import connected_components
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, table, utc


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_connected_components_of_long_chain_and_star_across_partitions(
    spark, uncoalesced
):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(2000)] + [(5000, 5000 + n) for n in range(300)]
    edges += [
        (rng.randrange(9000, 9400), rng.randrange(9000, 9400)) for _ in range(200)
    ]
    edges_df = table(
        spark,
        "scope long, src long, dst long",
        [(i, *edge) for i, edge in enumerate(edges)],
    )
    actual = brute_force.group_by_key(
        (component, node)
        for node, component in collect_rows(connected_components(edges_df))
    )
    expected = brute_force.find_connected_components(itertools.chain(*edges), edges)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(nodes) for node, nodes in expected.items() if node == min(nodes)
    )
    assert connected_components(edges_df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def pointers():
    rng = random.Random(5)
    chain = {key: key + 1 for key in range(70)} | {70: None}
    cycle_with_tail = {key: key + 1 for key in range(100, 137)} | {137: 118}
    random_graph = {
        key: rng.choice([None, 999, *range(300, 400)]) for key in range(300, 400)
    }
    return (
        chain
        | cycle_with_tail
        | random_graph
        | {200: 200, 201: 200, 202: 203, 203: 202, 204: 999}
    )


def follow_pointers(pointers, key, should_continue=lambda key: True):
    path = [key]
    while (
        should_continue(path[-1])
        and pointers[path[-1]] in pointers
        and pointers[path[-1]] not in path
    ):
        path.append(pointers[path[-1]])
    return path


def test_synonym_resolution_handles_chains_cycles_and_dangling_references(
    spark, pointers
):
    accepted = {70, *range(300, 400, 9)}
    rows = [
        {
            "usagekey": key,
            "canonicalname": f"Name {key}",
            "taxonomicstatus": "DOUBTFUL" if key in accepted else "SYNONYM",
            "acceptedusagekey": target,
        }
        for key, target in pointers.items()
    ]
    expected = []
    for key in pointers:
        *hops, last = follow_pointers(pointers, key, lambda node: node not in accepted)
        failure = "cycle" if pointers[last] in pointers else "dangling"
        expected.append(
            (key, "resolved", last, f"Name {last}", len(hops))
            if last in accepted
            else (key, failure, *[None] * 3)
        )
    assert_same_rows(
        backbone.resolve_synonyms(table(spark, schemas.BACKBONE, rows)), expected
    )


def test_clade_totals_count_each_record_once_despite_cycles(spark, pointers):
    keys = random.Random(6).choices([None, 999, *pointers], k=500)
    versions = [
        {"gbifid": str(n), "lastinterpreted": utc(2025, 2, 1), "taxonkey": key}
        for n, key in enumerate(keys)
    ]
    versions += versions[:50] + [
        {"gbifid": "1", "lastinterpreted": utc(2025, 1, 1), "taxonkey": 70}
    ]
    counts = Counter(keys)
    clades = brute_force.group_by_key(
        (ancestor, key)
        for key in pointers
        for ancestor in follow_pointers(pointers, key)
    )
    expected = [
        (
            key,
            len(follow_pointers(pointers, key)) - 1,
            len(clade) - 1,
            counts[key],
            sum(counts[member] for member in clade),
        )
        for key, clade in clades.items()
    ]
    tree_df = table(
        spark,
        schemas.BACKBONE,
        [{"usagekey": key, "parentkey": parent} for key, parent in pointers.items()],
    )
    assert_same_rows(
        backbone.compute_clade_record_totals(
            tree_df, table(spark, schemas.OCCURRENCE_EXPORT, versions)
        ),
        expected,
    )


def test_duplicate_specimens_match_on_either_identifier_and_ignore_blanks(spark):
    schema = "file_name string, gbifid string, occurrenceid string, institutioncode string, collectioncode string"
    rows = [
        ("a", "9", "x", None, None, None),
        ("a", "10", "x", "NHM", "Ent", "1"),
        ("a", "11", "", " nhm ", "ENT", "1"),
        ("a", "11", "y", None, None, None),
        ("a", "12", "y", None, None, None),
        ("b", "13", "x", "NHM", "Ent", "1"),
        ("a", "14", "", "NHM", " ", "1"),
        ("a", "15", "", "NHM", " ", "1"),
        ("a", "16", "X", "NHME", "nt", "1"),
        ("a", "16", "X", "NHME", "nt", "1"),
    ]
    duplicates_df = specimens.find_duplicate_specimens(
        table(spark, f"{schema}, catalognumber string", rows)
    )
    assert_same_rows(
        duplicates_df, [("a", gbifid, "10", 4) for gbifid in ("9", "10", "11", "12")]
    )


@pytest.fixture(scope="module")
def places():
    rng = random.Random(7)

    def sample_points(lon, lat, spread, count):
        return [
            (
                rng.uniform(lon - spread, lon + spread),
                rng.uniform(lat - spread, lat + spread),
            )
            for _ in range(count)
        ]

    def make_diagonal(offset):
        return [
            (20 + step / 4000 + offset, step / 4000 - offset) for step in range(240)
        ]

    return {
        "dense with strays": sample_points(8, 47, 0.001, 150)
        + sample_points(8, 47, 0.8, 250)
        + sample_points(0, 0, 80, 20)
        + [(-172.0, -47.0)],
        "just apart": make_diagonal(0) + make_diagonal(0.06362),
        "just linked": make_diagonal(0) + make_diagonal(0.06359),
        "antimeridian": [
            (179.99, 5.0),
            (-179.99, 5.0),
            (180.0, 9.0),
            (-180.0, 9.0),
            (170.0, 5.0),
        ],
        "polar": [
            (0.0, 90.0),
            (90.0, 90.0),
            (10.0, 89.96),
            (-170.0, 89.96),
            (0.0, -90.0),
        ],
        "alone": [(1.0, 1.0)],
    }


def make_occurrence_records(spark, points_by_species):
    rows = [
        (species, lat, lon)
        for species, points in points_by_species.items()
        for lon, lat in points
    ]
    invalid = [("alone", None, 1.0), ("alone", math.nan, 1.0), ("alone", 91.0, 1.0)]
    return table(
        spark,
        "species string, decimallatitude double, decimallongitude double",
        rows + rows[::3] + invalid,
    )


def test_nearest_neighbours_are_exact_at_any_distance(spark, places):
    expected = []
    for species, points in places.items():
        for point in points:
            nearest_m = min(
                (
                    brute_force.great_circle_m(point, other)
                    for other in points
                    if other != point
                ),
                default=None,
            )
            expected.append(
                (species, point[1], point[0], nearest_m, (nearest_m or 0) > 1e6)
            )
    assert_same_rows(
        proximity.find_isolated_records(make_occurrence_records(spark, places)),
        expected,
        1e-6,
    )


@pytest.mark.parametrize("levels", [1, proximity._FINEST_LEVEL])
def test_population_clustering_handles_dense_cells_poles_and_antimeridian(
    spark, places, monkeypatch, levels
):
    monkeypatch.setattr(proximity, "_FINEST_LEVEL", levels)
    expected = []
    for species, points in places.items():
        edges = [
            pair
            for pair in itertools.combinations(points, 2)
            if brute_force.great_circle_m(*pair) <= 10_000
        ]
        for (lon, lat), population in brute_force.find_connected_components(
            points, edges
        ).items():
            expected.append(
                (
                    species,
                    lat,
                    lon,
                    *min(point[::-1] for point in population),
                    len(population),
                )
            )
    assert {(row[0], row[-1]) for row in expected if row[0].startswith("just")} == {
        ("just apart", 240),
        ("just linked", 480),
    }
    assert_same_rows(
        proximity.cluster_populations(make_occurrence_records(spark, places)),
        expected,
        0,
    )
