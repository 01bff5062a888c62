import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit

from taxaspark import schemas
from taxaspark.models import analogues, classifiers, climate_space
from taxaspark.schemas import CLIMATE_VARIABLES
from tests import brute_force
from tests.support import collect_rows, table


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path to a dataset large enough for meaningful holdout metrics."""
    return str(data_root / "sf0.1")


def drop_non_finite_rows(rows):
    values = np.array(rows, float)
    return values[np.isfinite(values).all(1)]


def standardize(values):
    return (values - values.mean(0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(0), np.inf
    )


def test_saved_pca_model_projects_records_and_excludes_constant_variables(
    spark, tmp_path
):
    values = np.random.default_rng(11).normal(size=(60, 3)) @ np.array(
        [[9, 1, 0], [0, 2, 1e3], [1, 0, 3]]
    )
    df = table(
        spark,
        "a double, b double, c double, d double",
        [(*row, 0.1) for row in values] + [(1, None, 2, 3)],
    )
    components_df = climate_space.fit_components(
        df, str(tmp_path / "model"), list("abcd")
    )
    assert {name for (name,) in collect_rows(components_df, "variable")} == set("abc")
    scores = drop_non_finite_rows(
        collect_rows(
            climate_space.project_onto_components(df, str(tmp_path / "model")).drop(
                *"abcd"
            )
        )
    )
    variance_ratios = sorted(
        {ratio for (ratio,) in collect_rows(components_df, "explained_share")},
        reverse=True,
    )
    assert np.allclose(np.cov(scores.T, ddof=0), 3 * np.diag(variance_ratios))
    assert (
        climate_space.fit_components(df, str(tmp_path / "flat"), list("abd")).count()
        == 0
    )


def converged_kmeans_cost(points, rng):
    centroids, labels = points[rng.choice(len(points), 8, replace=False)], None
    while not np.array_equal(
        labels, labels := ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    ):
        centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
    return ((points - centroids[labels]) ** 2).sum()


def test_all_zones_are_used_when_nearly_all_cells_are_equal(spark, tmp_path):
    rows = [(0, n, float(2**n if n < 8 else 1), 5.0) for n in range(400)] + [
        (1, 0, math.nan, 5.0)
    ]
    cells_df = table(spark, "cell_row long, cell_col long, a double, b double", rows)
    result = collect_rows(climate_space.fit_zones(cells_df, str(tmp_path), ["a", "b"]))
    assert len(result) == 400 and {row[2] for row in result} == set(range(8))


def test_kmeans_raises_when_a_cluster_remains_empty(spark, monkeypatch):
    monkeypatch.setattr(climate_space, "_MAX_STARTS", 1)
    one_point_df = spark.range(1, 3).select(
        array_to_vector(lit([1.0])).alias("features"), col("id").alias("count")
    )
    with pytest.raises(RuntimeError, match="1 of 2 zones stay empty"):
        climate_space._fit_best_k_means(one_point_df, n_zones=2, n_distinct=2, starts=1)


def assert_good_analogues(result, names, profiles):
    points = standardize(profiles)
    index_by_name = {name: index for index, name in enumerate(names)}
    analogues_by_name = brute_force.group_by_key(
        (row[0], row[1:]) for row in sorted(result)
    )
    in_top_k = []
    assert analogues_by_name.keys() == index_by_name.keys()
    for name, rows in analogues_by_name.items():
        ranks, neighbours, reported_distances = zip(*rows)
        true_distances = np.linalg.norm(points - points[index_by_name[name]], axis=1)
        assert (
            ranks == (1, 2, 3, 4, 5)[: len(names) - 1]
            and len({name, *neighbours}) == len(rows) + 1
        )
        assert np.allclose(
            reported_distances,
            true_distances[[index_by_name[neighbour] for neighbour in neighbours]],
        )
        assert list(zip(reported_distances, neighbours)) == sorted(
            zip(reported_distances, neighbours)
        )
        in_top_k += [
            distance <= np.sort(true_distances)[len(rows)] + 1e-9
            for distance in reported_distances
        ]
    assert np.mean(in_top_k) >= 0.95


@pytest.mark.parametrize(
    "n_profiles, list_size, max_pivots", [(900, 8, 1000), (900, 8, 6), (3, 1, 1000)]
)
def test_analogues_with_small_list_size_and_duplicate_profiles(
    spark, n_profiles, list_size, max_pivots
):
    profiles = np.random.default_rng(13).normal(size=(n_profiles, 4)) * (1, 30, 5, 0)
    profiles[: n_profiles // 3] = profiles[0]
    names = [f"A{n}" for n in range(n_profiles)]
    variables = CLIMATE_VARIABLES[:4]
    rows = [
        {"accession": name, schemas.CLIMATE: dict(zip(variables, profile))}
        for name, profile in zip(names, profiles)
    ]
    records_df = table(
        spark,
        schemas.ANNOTATED,
        [*rows, {"accession": "incomplete", schemas.CLIMATE: {"bio1": 1.0}}],
    )
    analogues_df = analogues.find_climate_analogues(
        records_df, 5, variables, list_size, max_pivots
    )
    assert_good_analogues(collect_rows(analogues_df), names, profiles)


@pytest.mark.parametrize("labels", [["cold", "warm"], ["only", "only"], [None, None]])
def test_holdout_biome_labels_do_not_leak_into_training(spark, tmp_path, labels):
    def make_record(tax_id, value, *biomes):
        return {
            "tax_id": tax_id,
            schemas.CLIMATE: dict.fromkeys(CLIMATE_VARIABLES, value),
            schemas.REGIONS: {"biome": biomes},
        }

    rows = [
        make_record(1, value, label, label, None) for value, label in enumerate(labels)
    ] * 10
    rows += [make_record(5, 0, "secret")] * 50 + [
        make_record(2, 1, "either", "or"),
        make_record(3, math.nan, "incomplete"),
    ]
    examples_df = classifiers.build_biome_examples(
        table(spark, schemas.ANNOTATED, rows)
    )
    classifiers.fit_biome_model(examples_df, str(tmp_path / "model"))
    predictions_df, _ = classifiers.predict_biomes(examples_df, str(tmp_path / "model"))
    assert set(
        collect_rows(predictions_df.filter("tax_id > 1"), "tax_id", "predicted_biome")
    ) == {(5, labels[0]), (2, labels[1])}


@pytest.mark.parametrize("training_category", ["EN", "DD"])
def test_threat_scoring_handles_missing_classes_and_null_features(
    spark, tmp_path, training_category
):
    categories = {1: training_category, 5: "CR", 10: "LC"}
    rows = [
        {"gbifid": str(key), "specieskey": key, "iucnredlistcategory": category}
        for key, category in categories.items()
    ]
    examples_df = classifiers.build_threat_examples(
        table(spark, schemas.OCCURRENCE_EXPORT, rows)
    )
    classifiers.fit_threat_model(examples_df, str(tmp_path / "model"))
    scored_df, holdout_metric = classifiers.score_threats(
        examples_df, str(tmp_path / "model")
    )
    assert holdout_metric == 0.5 and all(
        0 <= score <= 1 for (score,) in collect_rows(scored_df, "threat_score")
    )
