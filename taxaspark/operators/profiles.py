"""Species profiles that join genomes with lineage and habitat data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from taxaspark.functions.climate import MEAN_TEMPERATURE, YEARLY_RAIN
from taxaspark.operators.annotation import region_names
from taxaspark.operators.catalog import (
    filter_ready_entries,
    get_current_gate_state,
    latest_annotation,
    tax_id_as_string,
)
from taxaspark.operators.genes import count_genes
from taxaspark.operators.lineage import enrich_with_lineage
from taxaspark.operators.relational import union_all
from taxaspark.operators.summaries import climate_summary, get_struct_field_names
from taxaspark.schemas import CLIMATE
from taxaspark.workspace import prepare_lookup_table

MIN_CORRELATION_SAMPLES = 3


def _aggregate_accession_stats(genes: DataFrame, records: DataFrame) -> DataFrame:
    ecoregions = records.select(
        "accession", explode(region_names("ecoregion")).alias("ecoregion")
    )
    variables = [MEAN_TEMPERATURE, YEARLY_RAIN]
    medians = [
        when(col("variable") == name, col("median")).alias(f"{name}_median")
        for name in variables
    ]
    stats = union_all(
        count_genes(genes),
        records.groupBy("accession").agg(count("*").alias("n_records")),
        ecoregions.groupBy("accession").agg(
            count_distinct("ecoregion").alias("n_ecoregions")
        ),
        climate_summary(records, variables).select("accession", *medians),
    )
    return stats.groupBy("accession").agg(
        *(F.max(name).alias(name) for name in stats.drop("accession").columns)
    )


def build_species_profiles(
    catalog: DataFrame,
    documents: DataFrame,
    gate: DataFrame,
    genes: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Return one row per annotated genome with its lineage, validation state, gene counts, climate and regions."""
    id_cols = ["tax_id", "accession", "species"]
    genomes = (
        latest_annotation(filter_ready_entries(catalog))
        .filter("n_annotations > 0")
        .select(*id_cols)
    )
    validation_states = get_current_gate_state(gate).select(
        col("tax_id").alias("gated_id"), "status"
    )
    stats = _aggregate_accession_stats(genes, records)
    stat_cols = stats.drop("accession").columns
    return (
        enrich_with_lineage(genomes, documents)
        .join(validation_states, tax_id_as_string() == col("gated_id"), "left")
        .join(prepare_lookup_table(stats), "accession", "left")
        .select(
            *id_cols,
            "family",
            "genus",
            coalesce("status", lit("new")).alias("gate_status"),
            *stat_cols,
        )
        .fillna(0, [name for name in stat_cols if name.startswith("n_")])
    )


def compute_genome_climate_correlation(
    genes: DataFrame, records: DataFrame
) -> DataFrame:
    """Correlate the protein-coding gene fraction with each climate variable's median across accessions."""
    coding_shares = count_genes(genes).select(
        "accession", (col("n_coding_genes") / col("n_genes")).alias("y")
    )
    samples = (
        climate_summary(records)
        .join(coding_shares, "accession")
        .select("variable", col("median").alias("x"), "y")
    )
    variables = records.sparkSession.range(1).select(
        explode(lit(get_struct_field_names(records, CLIMATE))).alias("variable")
    )
    is_defined = (
        (count("x") >= MIN_CORRELATION_SAMPLES)
        & (F.min("x") < F.max("x"))
        & (F.min("y") < F.max("y"))
    )
    covariance = covar_pop("x", "y")
    return (
        union_all(samples, variables)
        .groupBy("variable")
        .agg(
            count("x").alias("n_accessions"),
            when(
                is_defined, try_divide(covariance, stddev_pop("x") * stddev_pop("y"))
            ).alias("correlation"),
            when(is_defined, try_divide(covariance, var_pop("x"))).alias("slope"),
        )
    )
