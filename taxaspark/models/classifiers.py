"""Supervised models that predict biome from climate and extinction risk from a species' records.

The train/test split is grouped by taxon, so the reported metrics reflect performance on unseen species.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    floor,
    get,
    hypot,
    lit,
    log,
    log1p,
    percentile_approx,
    size,
    when,
)

from taxaspark.functions.geodesy import is_valid_coordinate
from taxaspark.models.scaling import complete_rows
from taxaspark.operators.annotation import region_names
from taxaspark.operators.fetch import get_latest_versions
from taxaspark.operators.specimens import THREATENED, UNTHREATENED, with_event_year
from taxaspark.schemas import CLIMATE, CLIMATE_VARIABLES, LATITUDE, LONGITUDE
from taxaspark.workspace import materialize_measured

# One in every N taxa is held out of training.
HOLD_OUT_EVERY = 5

_THREAT_FEATURES = [
    "log_records",
    "log_cells",
    "log_spread",
    "log_elevation_span",
    "years_collected",
    "years_unseen",
]
_PLAUSIBLE_ELEVATION_M = (-500, 9000)
_BASE_YEAR = 2000


def build_biome_examples(records: DataFrame) -> DataFrame:
    """Return records with complete climate data, setting ``known_biome`` for those in exactly one biome."""
    biomes = region_names("biome")
    examples = records.select(
        "tax_id",
        "occurrenceid",
        LATITUDE,
        LONGITUDE,
        when(size(biomes) == 1, get(biomes, 0)).alias("known_biome"),
        (col("tax_id") % HOLD_OUT_EVERY == 0).alias("held_out"),
        f"{CLIMATE}.*",
    )
    return complete_rows(examples, CLIMATE_VARIABLES)


def fit_biome_model(examples: DataFrame, path: str) -> None:
    """Fit a decision tree on the labelled examples that are not held out, and save it to a new path."""
    training = examples.filter(col("known_biome").isNotNull() & ~col("held_out"))
    label_indexer = StringIndexer(
        inputCol="known_biome", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    if label_indexer.labels:
        assembler = VectorAssembler(
            inputCols=list(CLIMATE_VARIABLES), outputCol="features"
        )
        tree = DecisionTreeClassifier(
            maxDepth=8, maxBins=64, minInstancesPerNode=5, seed=0
        )
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_biome",
            labels=label_indexer.labels,
        )
        stages = [
            assembler,
            tree.fit(assembler.transform(label_indexer.transform(training))),
            label_decoder,
        ]
    else:
        stages = [
            SQLTransformer(
                statement="SELECT *, CAST(NULL AS STRING) AS predicted_biome FROM __THIS__"
            )
        ]
    PipelineModel(stages).save(path)


def predict_biomes(examples: DataFrame, path: str) -> tuple[DataFrame, float | None]:
    """Add ``predicted_biome`` using the saved model. Also return its accuracy on the held-out examples, if any."""
    passthrough_cols = examples.drop(*CLIMATE_VARIABLES).columns
    is_correct = (col("predicted_biome") == col("known_biome")).cast("double")
    predictions, metrics = materialize_measured(
        PipelineModel.load(path)
        .transform(examples)
        .select(*passthrough_cols, "predicted_biome"),
        accuracy=avg(when(col("held_out"), is_correct)),
    )
    return predictions, metrics["accuracy"]


def build_threat_examples(export: DataFrame) -> DataFrame:
    """Return one row per species with its risk label, if any, and features for record count, range and collection period."""
    lat = col(LATITUDE)
    lon = col(LONGITUDE)
    category = col("iucnredlistcategory")
    is_threatened = when(category.isin(*THREATENED), True).when(
        category.isin(*UNTHREATENED), False
    )
    has_coordinates = is_valid_coordinate(lat, lon) & ((lat != 0) | (lon != 0))
    elevation = when(
        col("elevation").between(*_PLAUSIBLE_ELEVATION_M), col("elevation")
    )
    # Use quartiles rather than min/max, because a single coordinate outlier would inflate the range.
    quartiles = [
        percentile_approx(when(has_coordinates, axis), [0.25, 0.75], 100)
        for axis in (lat, lon)
    ]
    feature_exprs = [
        log1p(count("*")),
        log1p(
            approx_count_distinct(
                when(has_coordinates, floor(lat) * 1000 + floor(lon)), 0.1
            )
        ),
        log(hypot(*(bounds[1] - bounds[0] for bounds in quartiles)) + 0.01),
        log1p(F.max(elevation) - F.min(elevation)),
        F.max("year") - F.min("year"),
        _BASE_YEAR - F.max("year"),
    ]
    return (
        with_event_year(
            get_latest_versions(export).filter(col("specieskey").isNotNull())
        )
        .groupBy("specieskey")
        .agg(
            count("*").alias("n_records"),
            F.max(is_threatened).alias("known_threatened"),
            (col("specieskey") % HOLD_OUT_EVERY == 0).alias("held_out"),
            *(
                coalesce(value, lit(0.0)).alias(name)
                for name, value in zip(_THREAT_FEATURES, feature_exprs, strict=True)
            ),
        )
    )


def fit_threat_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression on the assessed species that are not held out, and save it to a new path."""
    assessed = examples.filter(col("known_threatened").isNotNull() & ~col("held_out"))
    training = assessed.select(
        *_THREAT_FEATURES,
        col("known_threatened").cast("long").alias("id"),
        lit(1.0).alias("weight"),
    )
    # Add one low-weight synthetic example per class so the fit is defined even if either or both classes are missing.
    prior = examples.sparkSession.range(2, numPartitions=1).withColumn(
        "weight", lit(1e-6)
    )
    training = training.unionByName(prior, allowMissingColumns=True).fillna(0.0)
    assembler = VectorAssembler(inputCols=_THREAT_FEATURES, outputCol="features")
    regression = LogisticRegression(
        labelCol="id", weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    )
    PipelineModel([assembler, regression.fit(assembler.transform(training))]).save(path)


def score_threats(examples: DataFrame, path: str) -> tuple[DataFrame, float | None]:
    """Add ``threat_score`` using the saved model. Also return its held-out ROC AUC, or None if a class is missing."""
    score = vector_to_array("probability")[1].alias("threat_score")
    label = when(col("held_out"), col("known_threatened").cast("double"))
    scored, metrics = materialize_measured(
        PipelineModel.load(path)
        .transform(examples)
        .select(*examples.drop(*_THREAT_FEATURES).columns, score),
        has_both=F.min(label) < F.max(label),
    )
    if not metrics["has_both"]:
        return scored, None
    held_out = scored.select("threat_score", label.alias("label")).dropna()
    return scored, BinaryClassificationEvaluator(
        rawPredictionCol="threat_score"
    ).evaluate(held_out)
