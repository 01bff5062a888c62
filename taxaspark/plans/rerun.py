"""Recovery job that reruns each species the audit reports as missed, starting from its failed stage."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    from_json,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from taxaspark import layout, schemas
from taxaspark.functions.climate import MEAN_TEMPERATURE
from taxaspark.functions.names import species_file_name
from taxaspark.functions.numbers import total
from taxaspark.operators import audit, fetch, summaries
from taxaspark.operators.annotation import Layers, annotate, climate_value, region_names
from taxaspark.operators.cleaning import (
    CleaningRules,
    deduplicate_records,
    filter_valid_records,
)
from taxaspark.operators.legacy import parse_occurrences
from taxaspark.operators.relational import union_all
from taxaspark.plans import JobResult
from taxaspark.session import together
from taxaspark.sources.jsonl import to_json_line
from taxaspark.sources.partitions import replace_partitions
from taxaspark.sources.tables import Table, table_append
from taxaspark.workspace import prepare_lookup_table, materialize, materialize_measured

# Composite key of a missed species. Each key is reprocessed independently, so one run's files never affect another's results.
MISSED_SPECIES_KEY = [*audit.RUN_KEY, "stage", "species_key"]
OUTCOMES = NO_RECORDS, ALL_DROPPED, RECOVERED = "no_records", "all_dropped", "recovered"


@dataclass(frozen=True)
class RerunOutputs:
    """Output directory for the regenerated files, and optional tables for the new records and summaries.

    Files are written to ``window_start=<W>/run_ts=<T>/stage=<failed stage>/output=<raw, cleaned or spatial>/``.
    """

    folder: str
    occurrence_table: str | None = None
    summary_table: str | None = None


def _get_input_records(
    lines: DataFrame,
    record_lines: DataFrame,
    missed_species: DataFrame,
    export: DataFrame,
    limit: int,
) -> DataFrame:
    """Return each failed stage's input: refetched records for downloads, otherwise the previous stage's output."""
    missed_taxa = audit.get_validated_lines(lines).join(
        missed_species.filter("stage = 'download'"), [*audit.RUN_KEY, "species_key"]
    )
    fetched = fetch.fetch_species_occurrences(
        fetch.request_projection(missed_taxa, *MISSED_SPECIES_KEY), export, limit
    )
    next_stage = when(col("stage") == "raw", "cleaning").otherwise("spatial")
    missed_lines = (
        audit.filter_species_file_lines(record_lines)
        .withColumn("stage", next_stage)
        .join(missed_species, MISSED_SPECIES_KEY, "left_semi")
    )
    stored = parse_occurrences(missed_lines).filter("is_loaded")
    columns = [
        *MISSED_SPECIES_KEY,
        species_file_name(col("species_key")).alias("file_name"),
        *schemas.OCCURRENCE.names,
    ]
    return materialize(fetched.select(*columns).union(stored.select(*columns)))


def _clean_records(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    # Cleaning expects ``run_ts`` to be a fetch timestamp. Here it is a directory name, constant for each missed species key.
    without_timestamp = raw.withColumns(
        {"run_name": col("run_ts"), "run_ts": lit(None).cast("timestamp")}
    )
    deduplicated = deduplicate_records(
        filter_valid_records(without_timestamp, rules),
        "window_start",
        "run_name",
        "stage",
    )
    return materialize(
        deduplicated.withColumn("run_ts", col("run_name")).drop("run_name")
    )


def _build_summaries(annotated: DataFrame) -> DataFrame:
    """Summarize by run, stage and accession, encoding this composite key in ``accession`` for the summary operators."""
    key_columns = [*audit.RUN_KEY, "stage", "accession"]
    keyed = annotated.filter(col("accession").isNotNull()).withColumn(
        "accession", to_json(struct(*key_columns))
    )
    parsed_key = from_json("accession", schemas.uniform(key_columns, schemas.TEXT))
    return materialize(
        summaries.merge_summaries(keyed).withColumns(
            {name: parsed_key[name] for name in key_columns}
        )
    )


def _build_recovery_report(
    missed_species: DataFrame, records: DataFrame, annotated: DataFrame
) -> DataFrame:
    metric_rows = union_all(
        missed_species,
        records.select(*MISSED_SPECIES_KEY, lit(1).alias("input")),
        annotated.select(
            *MISSED_SPECIES_KEY,
            lit(1).alias("annotated"),
            climate_value(MEAN_TEMPERATURE).alias("temperature")
        ),
        annotated.select(
            *MISSED_SPECIES_KEY, explode(region_names("ecoregion")).alias("ecoregion")
        ).distinct(),
    )
    outcome = (
        when(total("input") == 0, NO_RECORDS)
        .when(total("annotated") == 0, ALL_DROPPED)
        .otherwise(RECOVERED)
    )
    return metric_rows.groupBy(*MISSED_SPECIES_KEY).agg(
        total("input").alias("n_input"),
        total("annotated").alias("n_annotated"),
        avg("temperature").alias("bio1_mean"),
        count("ecoregion").alias("n_ecoregions"),
        outcome.alias("outcome"),
    )


def run_missed_species(
    lines: DataFrame,
    record_lines: DataFrame,
    export: DataFrame,
    rules: CleaningRules,
    layers: Layers,
    outputs: RerunOutputs,
    run_id: str,
    limit: int = fetch.RECORDS_PER_SPECIES,
) -> JobResult:
    """Fetch, clean and annotate the species missed by stored runs, and report the recovery outcome of each.

    ``lines`` is the audit input, and ``record_lines`` holds the lines of the runs' species files.
    """
    missed_species = prepare_lookup_table(
        audit.find_missed_species(audit.compute_species_progress(lines)).select(
            *MISSED_SPECIES_KEY
        )
    )
    records = _get_input_records(lines, record_lines, missed_species, export, limit)
    cleaned = _clean_records(records.filter("stage != 'spatial'"), rules)
    annotated = materialize(
        annotate(union_all(cleaned, records.filter("stage = 'spatial'")), layers)
    )
    summary = _build_summaries(annotated)
    summary_schema = schemas.summary(layers.variables, list(layers.region_fields))

    def serialize_output(
        df: DataFrame, schema: StructType, output_path: str
    ) -> DataFrame:
        folder, _, file_name = output_path.partition("/")
        path_columns = {
            "output": lit(folder),
            "file_name": lit(file_name) if file_name else col("file_name"),
        }
        return df.withColumns(path_columns).select(
            *audit.RUN_KEY,
            "stage",
            *path_columns,
            to_json_line(df, *schema.names).alias("line")
        )

    output_lines = union_all(
        serialize_output(
            records.filter("stage = 'download'"), schemas.OCCURRENCE, "raw"
        ),
        serialize_output(cleaned, schemas.OCCURRENCE, "cleaned"),
        serialize_output(annotated, schemas.ANNOTATED, layout.SPATIAL_RECORDS),
        serialize_output(summary, summary_schema, layout.SPATIAL_SUMMARY),
    )
    counters = {outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES}
    steps = [
        partial(
            materialize_measured,
            _build_recovery_report(missed_species, records, annotated),
            **counters
        ),
        partial(
            replace_partitions,
            output_lines,
            outputs.folder,
            *output_lines.drop("line").columns
        ),
    ]
    if outputs.occurrence_table:
        steps.append(
            partial(
                table_append,
                cleaned,
                Table(outputs.occurrence_table, schemas.OCCURRENCE),
                run_id,
            )
        )
    if outputs.summary_table:
        steps.append(
            partial(
                table_append,
                summary,
                Table(outputs.summary_table, summary_schema),
                run_id,
            )
        )
    return JobResult(*together(lines.sparkSession, *steps)[0])
