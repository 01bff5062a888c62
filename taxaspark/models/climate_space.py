"""Principal component analysis (PCA) of climate variables and k-means clustering into climate zones."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count

from taxaspark.models.scaling import Scaling, complete_rows
from taxaspark.operators.relational import computed_once, create_small_df
from taxaspark.schemas import CLIMATE_VARIABLES, DOUBLE, LONG, TEXT, struct
from taxaspark.session import together
from taxaspark.workspace import prepare_lookup_table, materialize_measured

COMPONENTS_SCHEMA = struct(
    component_no=LONG, variable=TEXT, loading=DOUBLE, explained_share=DOUBLE
)

N_COMPONENTS = 3
N_ZONES = 8

_MAX_STARTS = 18


def fit_components(
    climate: DataFrame,
    model_dir: str,
    variables: Sequence[str] = CLIMATE_VARIABLES,
    n_components: int = N_COMPONENTS,
) -> DataFrame:
    """Fit PCA on the variables' correlation matrix, save the components to a new directory, and return them.

    Spark computes the matrix, which has one row per variable; only its eigendecomposition runs on the driver. Each
    component's sign is chosen so that its largest-magnitude loading is positive.
    """
    spark = climate.sparkSession
    complete_df = complete_rows(climate, variables)
    scaling = Scaling.fit(complete_df, variables)
    varying_scaling = scaling.varying()
    loadings = []
    if len(varying_scaling.moments) >= n_components:
        corr_matrix = Correlation.corr(
            complete_df.select(
                array_to_vector(varying_scaling.vector()).alias("features")
            ),
            "features",
        ).first()[0]
        eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix.toArray())
        for component_no in range(1, n_components + 1):
            component, variance_ratio = eigenvectors[:, -component_no], eigenvalues[
                -component_no
            ] / len(eigenvalues)
            component = component * np.sign(component[np.abs(component).argmax()])
            loadings += [
                (component_no, name, loading, variance_ratio)
                for name, loading in zip(varying_scaling.moments, component)
            ]
    scaling.save(spark, f"{model_dir}/scaling")
    create_small_df(spark, COMPONENTS_SCHEMA, loadings).write.parquet(
        f"{model_dir}/axes"
    )
    return spark.read.schema(COMPONENTS_SCHEMA).parquet(f"{model_dir}/axes")


def project_onto_components(climate: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``component_<n>`` score column for each principal component saved by ``fit_components``."""
    spark = climate.sparkSession
    moments = Scaling.load(spark, f"{model_dir}/scaling").moments
    scores = {}
    for row in sorted(
        spark.read.schema(COMPONENTS_SCHEMA).parquet(f"{model_dir}/axes").collect()
    ):
        name, (mean, sd) = f"component_{row.component_no}", moments[row.variable]
        scores[name] = scores.get(name, 0.0) + (col(row.variable) - mean) * (
            row.loading / sd
        )
    return climate.withColumns(scores)


def _with_features(cells: DataFrame, scaling: Scaling) -> DataFrame:
    scaled = computed_once(
        complete_rows(cells, list(scaling.moments)), scaled=scaling.vector()
    )
    return scaled.withColumn("features", array_to_vector("scaled"))


def assign_zones(cells: DataFrame, model_dir: str) -> DataFrame:
    """Return ``zone_no`` and ``scaled`` features for each complete cell, using the model saved by ``fit_zones``."""
    scaled = _with_features(
        cells, Scaling.load(cells.sparkSession, f"{model_dir}/scaling")
    )
    predictions = KMeansModel.load(f"{model_dir}/centres").transform(scaled)
    return predictions.select(
        "cell_row",
        "cell_col",
        col("prediction").cast("long").alias("zone_no"),
        "scaled",
    )


def _fit_best_k_means(
    training: DataFrame, n_zones: int, n_distinct: int, starts: int
) -> KMeansModel:
    """Return the lowest-cost model from several starts, retrying only while every fit leaves an empty cluster."""

    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        k_means = KMeans(
            k=n_zones,
            weightCol="count",
            seed=seed,
            initSteps=2 + 4 * (seed // starts),
            maxIter=100,
            tol=0.02,
        )
        model = k_means.fit(training)
        n_empty = min(n_zones, n_distinct) - np.count_nonzero(
            model.summary.clusterSizes
        )
        return n_empty, model.summary.trainingCost, seed, model

    fits = []
    while not fits or (min(fits)[0] and len(fits) < _MAX_STARTS):
        fits += together(
            training.sparkSession,
            *(partial(fit, len(fits) + start) for start in range(starts)),
        )
    if n_empty := min(fits)[0]:
        raise RuntimeError(
            f"{n_empty} of {n_zones} zones stay empty after {len(fits)} starts. Ask for fewer zones."
        )
    return min(fits)[-1]


def fit_zones(
    cells: DataFrame,
    model_dir: str,
    variables: Sequence[str] = CLIMATE_VARIABLES,
    n_zones: int = N_ZONES,
    starts: int = 6,
) -> DataFrame:
    """Fit k-means climate zones, save them to a new directory, and return each cell's zone and squared centroid distance.

    Cells with identical climate values are deduplicated and weighted by count for training.
    """
    complete_cells = complete_rows(cells, variables)
    climate_counts, metrics = materialize_measured(
        complete_cells.groupBy(*variables).count(), rows=count("*")
    )
    if not metrics["rows"]:
        return cells.selectExpr(
            "cell_row", "cell_col", "0L AS zone_no", "0D AS squared_distance"
        ).limit(0)
    scaling = Scaling.fit(complete_cells, variables)
    scaling.save(cells.sparkSession, f"{model_dir}/scaling")
    training = _with_features(climate_counts, scaling).select("features", "count")
    _fit_best_k_means(training, n_zones, metrics["rows"], starts).save(
        f"{model_dir}/centres"
    )

    assignments = assign_zones(cells, model_dir)
    features = [col("scaled")[i] for i in range(len(variables))]
    centroids = assignments.groupBy("zone_no").agg(
        array(*map(avg, features)).alias("mean")
    )
    squared_distance = sum(
        F.pow(feature - col("mean")[i], 2) for i, feature in enumerate(features)
    )
    return assignments.join(prepare_lookup_table(centroids), "zone_no").select(
        "cell_row", "cell_col", "zone_no", squared_distance.alias("squared_distance")
    )
