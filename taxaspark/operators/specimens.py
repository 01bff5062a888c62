"""Specimen summaries by location, date and source, plus duplicate and change detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    from_json,
    lag,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    trim,
    when,
)

from taxaspark.functions.dates import extract_event_date
from taxaspark.functions.text import ascii_lower, empty_as_null, is_non_empty
from taxaspark.grid import Grid
from taxaspark.operators.cleaning import parse_site
from taxaspark.operators.components import connected_components
from taxaspark.operators.relational import computed_once, top_n_per_key
from taxaspark.schemas import LATITUDE, LONGITUDE, LOCATION_COLUMNS, UNCERTAINTY
from taxaspark.workspace import prepare_lookup_table, materialize

# Red List categories: vulnerable, endangered and critically endangered; least concern and near threatened.
THREATENED = ("VU", "EN", "CR")
UNTHREATENED = ("LC", "NT")

FIRST_PLAUSIBLE_YEAR = 1600

_RECORD_KEY = ["file_name", "gbifid"]


def thin_by_grid_cell(cleaned: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Keep the most precise record per species file and raster cell, with the number of records it represents."""
    most_precise = F.min(struct(UNCERTAINTY, "gbifid", LATITUDE, LONGITUDE))
    cell_key = ["file_name", "cell_row", "cell_col"]
    return (
        cleaned.withColumns(grid.cell_of(col(LONGITUDE), col(LATITUDE)))
        .groupBy(*cell_key)
        .agg(most_precise.alias("best"), F.count("*").alias("n_records"))
        .select(
            *cell_key,
            *(f"best.{name}" for name in ("gbifid", *LOCATION_COLUMNS)),
            "n_records",
        )
    )


def summarize_sources(cleaned: DataFrame) -> DataFrame:
    """Return the record count, record share and institutions per accession, dataset and licence."""
    source_key = ["accession", "datasetkey", "license"]
    institution_counts = (
        cleaned.filter(col("accession").isNotNull())
        .groupBy(
            *source_key, empty_as_null(col("institutioncode")).alias("institution")
        )
        .count()
    )
    sources = materialize(
        institution_counts.groupBy(*source_key).agg(
            F.sum("count").alias("n_records"),
            sort_array(collect_list("institution")).alias("institutions"),
        )
    )
    totals = prepare_lookup_table(
        sources.groupBy("accession").agg(F.sum("n_records").alias("n_all"))
    )
    share = (col("n_records") / col("n_all")).alias("record_share")
    return sources.join(totals, "accession").select(
        *source_key, "n_records", share, "institutions"
    )


def rollup_by_admin_area(raw: DataFrame) -> DataFrame:
    """Count distinct records, species, threatened species and endemic species per administrative area."""
    area_key = ["admin_level", "gid"]
    record_areas = (
        raw.select(
            *_RECORD_KEY,
            "iucnredlistcategory",
            posexplode(array("gadm.*")).alias("level", "area"),
        )
        .select(
            "*", col("level").cast("long").alias("admin_level"), "area.gid", "area.name"
        )
        .filter(is_non_empty(col("gid")))
    )
    record_counts = record_areas.groupBy(*area_key).agg(
        count_distinct("gbifid").alias("n_records")
    )
    presence = materialize(
        record_areas.select(
            *area_key,
            "file_name",
            "name",
            col("iucnredlistcategory").isin(*THREATENED).alias("at_risk"),
        )
        .distinct()
        .groupBy(*area_key, "file_name")
        .agg(F.min("name").alias("name"), bool_or("at_risk").alias("at_risk"))
    )
    area_counts = prepare_lookup_table(
        presence.groupBy("admin_level", "file_name").agg(F.count("*").alias("n_areas"))
    )
    species_counts = (
        presence.join(area_counts, ["admin_level", "file_name"])
        .groupBy(*area_key)
        .agg(
            F.min("name").alias("area_name"),
            F.count("*").alias("n_species"),
            count_if("at_risk").alias("n_threatened"),
            count_if(col("n_areas") == 1).alias("n_endemic"),
        )
    )
    return species_counts.join(record_counts, area_key).select(
        *area_key, "area_name", "n_records", "n_species", "n_threatened", "n_endemic"
    )


def with_event_year(records: DataFrame) -> DataFrame:
    """Add ``year`` and ``has_day`` from ``eventdate``; both are null unless it starts with a valid, plausible date."""
    date_text = col("date_text")
    year = F.year(date_text.try_cast("date"))
    is_plausible = year >= FIRST_PLAUSIBLE_YEAR
    return computed_once(
        records, date_text=extract_event_date(col("eventdate"))
    ).select(
        *records.columns,
        when(is_plausible, year.cast("long")).alias("year"),
        when(is_plausible, length(date_text) == len("YYYY-MM-DD")).alias("has_day"),
    )


def count_records_by_decade(raw: DataFrame) -> DataFrame:
    """Count records per species file and collection decade (null if undated), using each record's latest fetch."""
    year = col("year")
    return (
        with_event_year(top_n_per_key(raw, _RECORD_KEY, [desc("run_ts")]))
        .groupBy("file_name", (year - year % 10).alias("decade"))
        .agg(
            F.count("*").alias("n_records"),
            count_if("has_day").alias("n_full_dates"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
        )
    )


def count_refetch_changes(raw: DataFrame) -> DataFrame:
    """Count added, dropped, relocated and unchanged records between consecutive fetches of a species file.

    Both windows have at most one row per fetch in each partition, regardless of the species' record count.
    """
    fetch_key = ["file_name", "run_ts"]
    location = struct(*LOCATION_COLUMNS)
    record_window = Window.partitionBy(*_RECORD_KEY).orderBy("run_ts")
    counts_by_last_seen = (
        parse_site(raw.select(*_RECORD_KEY, "run_ts", *LOCATION_COLUMNS))
        .distinct()
        .select(
            *fetch_key,
            lag("run_ts").over(record_window).alias("last_seen"),
            (location == lag(location).over(record_window)).alias("same"),
        )
        .groupBy(*fetch_key, "last_seen")
        .agg(F.count("*").alias("n_records"), count_if("same").alias("n_same"))
    )
    # Within a fetch, only the latest last_seen value can match the immediately preceding fetch.
    fetches = counts_by_last_seen.groupBy(*fetch_key).agg(
        F.sum("n_records").alias("size"),
        F.max(struct("last_seen", "n_records", "n_same")).alias("latest"),
    )
    previous = col("previous")
    latest = col("latest")

    def overlap_count(count: Column) -> Column:
        return when(latest.last_seen == previous.run_ts, count).otherwise(0)

    n_retained = overlap_count(latest.n_records)
    n_unchanged = overlap_count(latest.n_same)
    fetch_window = Window.partitionBy("file_name").orderBy("run_ts")
    return (
        fetches.withColumn("previous", lag(struct("run_ts", "size")).over(fetch_window))
        .filter(previous.isNotNull())
        .select(
            *fetch_key,
            previous.run_ts.alias("previous_run_ts"),
            (col("size") - n_retained).alias("n_added"),
            (previous["size"] - n_retained).alias("n_dropped"),
            (n_retained - n_unchanged).alias("n_changed"),
            n_unchanged.alias("n_same"),
        )
    )


def find_duplicate_specimens(raw: DataFrame) -> DataFrame:
    """Group the records of a species file that are transitively linked by occurrence id or catalogue number.

    Records sharing an identifier link only to the lowest ``gbifid``, so a common identifier adds one edge per record.
    """

    def node_id(gbifid_column: str) -> Column:
        return to_json(array("file_name", gbifid_column))

    catalog_parts = [
        ascii_lower(trim(name))
        for name in ("institutioncode", "collectioncode", "catalognumber")
    ]
    catalog_key = concat(
        *(concat(length(part), lit(":"), empty_as_null(part)) for part in catalog_parts)
    )
    occurrence_key = concat(lit("id:"), empty_as_null(col("occurrenceid")))
    record_identifiers = raw.select(
        *_RECORD_KEY, explode(array(occurrence_key, catalog_key)).alias("identifier")
    )
    record_identifiers = materialize(
        record_identifiers.filter(col("identifier").isNotNull()).distinct()
    )
    shared_identifiers = (
        record_identifiers.groupBy("file_name", "identifier")
        .agg(F.min("gbifid").alias("lowest"), F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    edges = (
        record_identifiers.join(
            prepare_lookup_table(shared_identifiers), ["file_name", "identifier"]
        )
        .filter(col("gbifid") != col("lowest"))
        .select(
            col("file_name").alias("scope"),
            node_id("gbifid").alias("src"),
            node_id("lowest").alias("dst"),
        )
    )
    record_key = from_json("node", "array<string>")
    members = connected_components(edges).select(
        record_key[0].alias("file_name"), record_key[1].alias("gbifid"), "component"
    )
    groups = members.groupBy("component").agg(
        F.min("gbifid").alias("specimen_id"), F.count("*").alias("group_size")
    )
    return members.join(prepare_lookup_table(groups), "component").select(
        *_RECORD_KEY, "specimen_id", "group_size"
    )
