"""A resumable end-to-end pipeline run for taxa that are new in the catalog."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode_outer,
    when,
)

from taxaspark import filesystem, layout, schemas
from taxaspark.functions.climate import MEAN_TEMPERATURE
from taxaspark.functions.links import NAMES_BASE_URL, PORTAL_BASE_URL
from taxaspark.functions.names import species_file_name, species_key
from taxaspark.functions.numbers import total
from taxaspark.operators.annotation import Layers, climate_value, region_names
from taxaspark.operators.cleaning import CleaningRules, Thresholds
from taxaspark.operators.fetch import RECORDS_PER_SPECIES
from taxaspark.operators.relational import union_all
from taxaspark.plans import JobResult
from taxaspark.plans.audit import run_audit
from taxaspark.plans.occurrences import run_cleaning, run_fetch, run_range
from taxaspark.plans.provenance import run_provenance
from taxaspark.plans.spatial import run_spatial
from taxaspark.plans.taxonomy import TaxonomyOutputs, run_taxonomy
from taxaspark.sources.datasets import read_validated
from taxaspark.sources.jsonl import jsonl_scan
from taxaspark.sources.lines import read_runs
from taxaspark.sources.species_files import species_file_scan
from taxaspark.workspace import scratch_scope

STAGES = ("taxonomy", "fetch", "cleaning", "spatial", "range", "provenance", "audit")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunInputs:
    """Input datasets for a pipeline run."""

    catalog: DataFrame
    documents: DataFrame
    backbone: DataFrame
    export: DataFrame
    land: DataFrame
    country_points: DataFrame
    layers: Layers


@dataclass(frozen=True)
class FullRun:
    """A pipeline run that writes to its own folder under ``runs`` and appends to the tables under ``tables``.

    Each stage reads persisted upstream output and writes a completion marker. ``run`` skips completed stages.
    """

    inputs: RunInputs
    runs: str
    tables: str
    window_start: str
    run_ts: str
    limit: int = RECORDS_PER_SPECIES
    thresholds: Thresholds = Thresholds()
    portal_base: str = PORTAL_BASE_URL
    names_base: str = NAMES_BASE_URL

    @property
    def spark(self) -> SparkSession:
        return self.inputs.catalog.sparkSession

    @property
    def folder(self) -> str:
        return layout.run_dir(self.runs, self.window_start, self.run_ts)

    @property
    def run_id(self) -> str:
        return f"{self.window_start}_{self.run_ts}"

    def run(self, until: str = STAGES[-1]) -> dict[str, int]:
        """Run the unfinished stages up to and including ``until``, and return their counters."""
        counts = {}
        for stage in STAGES[: STAGES.index(until) + 1]:
            marker = self._path(f"_done/{stage}")
            if filesystem.exists(self.spark, marker):
                _log.info("Stage %s of run %s is already done.", stage, self.run_id)
                continue
            with scratch_scope(self.spark):
                result = getattr(self, f"_{stage}")()
            counts |= {
                f"{stage}.{name}": value for name, value in result.counts.items()
            }
            filesystem.touch(self.spark, marker)
        return counts

    def report(self) -> DataFrame:
        """Return one row per validated taxon, summarizing each stage's output."""
        annotated = jsonl_scan(
            self.spark, self._path(layout.SPATIAL_RECORDS), schemas.ANNOTATED
        )
        ecoregions = posexplode_outer(region_names("ecoregion")).alias(
            "position", "ecoregion"
        )
        by_ecoregion = annotated.select(
            "tax_id", climate_value(MEAN_TEMPERATURE).alias("temperature"), ecoregions
        )
        # Each record explodes to one row per ecoregion. Count only the first to avoid double counting.
        combined = union_all(
            self._raw_counts(),
            by_ecoregion.withColumn("is_first", expr("coalesce(position, 0) = 0")),
        )
        taxon_stats = combined.groupBy("tax_id").agg(
            total("n_occurrences").alias("n_raw"),
            count_if("is_first").alias("n_cleaned"),
            avg(when(col("is_first"), col("temperature"))).alias("bio1_mean"),
            count_distinct("ecoregion").alias("n_ecoregions"),
        )
        range_schema = schemas.struct(file_name=schemas.TEXT, range_km2=schemas.DOUBLE)
        links = jsonl_scan(
            self.spark, self._path(layout.PROVENANCE), schemas.PROVENANCE
        ).select("tax_id", "gtf_url")
        return (
            self._validated()
            .filter(col("tax_id").isNotNull())
            .withColumn("file_name", species_file_name(species_key(col("species"))))
            .join(taxon_stats, "tax_id", "left")
            .fillna(0, ["n_raw", "n_cleaned", "n_ecoregions"])
            .join(links, "tax_id", "left")
            .join(
                jsonl_scan(self.spark, self._path(layout.RANGES), range_schema),
                "file_name",
                "left",
            )
            .select(
                col("tax_id").cast("long"),
                "accession",
                col("species").alias("scientificname"),
                *taxon_stats.drop("tax_id").columns,
                "range_km2",
                "gtf_url",
            )
        )

    def _path(self, output: str) -> str:
        return f"{self.folder}/{output}"

    def _table(self, name: str) -> str:
        return f"{self.tables}/{name}"

    def _validated(self) -> DataFrame:
        return read_validated(self.spark, self._path(layout.VALIDATED_TAXA))

    def _species_files(self, stage: str) -> DataFrame:
        return species_file_scan(self.spark, self._path(stage))

    def _raw_counts(self) -> DataFrame:
        """Read the counts written by the fetch stage, falling back to a scan of the species files if missing."""
        if filesystem.exists(self.spark, self._path(layout.RAW_COUNTS)):
            return jsonl_scan(
                self.spark, self._path(layout.RAW_COUNTS), schemas.RAW_COUNTS
            )
        return self._species_files(layout.RAW).select(
            "tax_id", lit(1).alias("n_occurrences")
        )

    def _taxonomy(self) -> JobResult:
        outputs = TaxonomyOutputs(
            self._path(layout.TAXONOMY),
            self._table("taxonomy"),
            self._table("gate_log"),
        )
        return run_taxonomy(
            self.inputs.catalog,
            self.inputs.documents,
            self.inputs.backbone,
            outputs,
            self.run_id,
        )

    def _fetch(self) -> JobResult:
        folder = self._path(layout.RAW)
        counts_output = self._path(layout.RAW_COUNTS)
        return run_fetch(
            self._validated(), self.inputs.export, folder, self.limit, counts_output
        )

    def _cleaning(self) -> JobResult:
        rules = CleaningRules.build(
            self.inputs.land, self.inputs.country_points, self.thresholds
        )
        raw = self._species_files(layout.RAW)
        folder = self._path(layout.CLEANED)
        return run_cleaning(
            raw, rules, folder, table=self._table("occurrences"), run_id=self.run_id
        )

    def _spatial(self) -> JobResult:
        cleaned = self._species_files(layout.CLEANED)
        outputs = (
            self._path(layout.SPATIAL_RECORDS),
            self._path(layout.SPATIAL_SUMMARY),
            self._table("summaries"),
        )
        return run_spatial(cleaned, self.inputs.layers, *outputs, self.run_id)

    def _range(self) -> JobResult:
        cleaned = self._species_files(layout.CLEANED)
        return run_range(
            cleaned, self._table("ranges"), self.run_id, self._path(layout.RANGES)
        )

    def _provenance(self) -> JobResult:
        outputs = self._path(layout.PROVENANCE), self._table("provenance")
        base_urls = self.portal_base, self.names_base
        return run_provenance(
            self._validated(), self.inputs.catalog, *outputs, self.run_id, *base_urls
        )

    def _audit(self) -> JobResult:
        return run_audit(read_runs(self.spark, self.folder), self._path(layout.AUDIT))
