"""The declared layout of every dataset. Nothing is ever inferred from data.

DataFrames and Parquet tables use lower-case names. JSON files keep the camel case of the public data services;
``json_spelling`` translates. A field that is not nullable is required: tables set rows without it aside.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

CLIMATE_VARIABLES = tuple(f"bio{number}" for number in range(1, 20))
REGION_FIELDS = ("realm", "biome", "ecoregion")
RANK_COLUMNS = ("kingdom", "phylum", "class_name", "order_name", "family", "genus")

LATITUDE = "decimallatitude"
LONGITUDE = "decimallongitude"
UNCERTAINTY = "coordinateuncertaintyinmeters"
LOCATION_COLUMNS = (LATITUDE, LONGITUDE, UNCERTAINTY)
CLIMATE = "clim_chelsa"
REGIONS = "biogeo_ecoregion"

# The GTF attribute keys that become columns of the gene table.
GENE_ATTRIBUTES = (
    "gene_id",
    "gene_version",
    "gene_source",
    "gene_biotype",
    "transcript_id",
    "transcript_version",
    "transcript_source",
    "transcript_biotype",
    "tag",
    "exon_number",
    "exon_id",
    "exon_version",
    "protein_id",
    "protein_version",
    "gene_name",
)

# JSON keys that are not spelt in lower case.
_CAMEL_CASE_KEYS = (
    "acceptedUsageKey",
    "basisOfRecord",
    "biogeo_Ecoregion",
    "canonicalName",
    "catalogNumber",
    "clim_CHELSA",
    "collectionCode",
    "coordinateUncertaintyInMeters",
    "countryCode",
    "datasetKey",
    "decimalLatitude",
    "decimalLongitude",
    "eventDate",
    "gbifID",
    "gbif_acceptedUsageKey",
    "gbif_matchType",
    "gbif_scientificName",
    "gbif_usageKey",
    "geodeticDatum",
    "GTF",
    "hasCoordinate",
    "hasGeospatialIssue",
    "institutionCode",
    "iucnRedListCategory",
    "lastInterpreted",
    "occurrenceID",
    "occurrenceStatus",
    "parentKey",
    "scientificName",
    "speciesKey",
    "taxonKey",
    "taxonomicStatus",
    "taxonRank",
    "usageKey",
)
_JSON_KEYS = {key.lower(): key for key in _CAMEL_CASE_KEYS} | {
    "class_name": "class",
    "order_name": "order",
}

# Type names of a JSON field list, as data warehouses export table schemas.
_FIELD_LIST_TYPES = {
    "STRING": TEXT,
    "INTEGER": LONG,
    "FLOAT": DOUBLE,
    "BOOLEAN": BOOLEAN,
    "TIMESTAMP": TIMESTAMP,
}


def struct(*parts: StructType, **fields: DataType) -> StructType:
    """The fields of ``parts`` followed by the named, nullable ``fields``."""
    inherited = [field for part in parts for field in part]
    return StructType(
        inherited + [StructField(name, kind) for name, kind in fields.items()]
    )


def uniform(names: Iterable[str], kind: DataType) -> StructType:
    """A struct whose fields all have one type."""
    return struct(**dict.fromkeys(names, kind))


def with_required_fields(schema: StructType, *names: str) -> StructType:
    """``schema`` with exactly the named fields required."""
    return StructType(
        [
            StructField(field.name, field.dataType, field.name not in names)
            for field in schema
        ]
    )


def to_json_file_type(kind: DataType) -> DataType:
    """``kind`` with every field, at any depth, nullable and named as it is in JSON files."""
    if isinstance(kind, StructType):
        return struct(
            **{
                _JSON_KEYS.get(field.name, field.name): to_json_file_type(
                    field.dataType
                )
                for field in kind
            }
        )
    if isinstance(kind, ArrayType):
        return ArrayType(to_json_file_type(kind.elementType))
    return kind


def from_field_list(fields: Sequence[Mapping]) -> StructType:
    """The schema described by a JSON list of ``name``, ``type``, optional ``mode`` and nested ``fields``."""
    schema = StructType()
    for field in fields:
        kind = (
            from_field_list(field["fields"])
            if field["type"] == "RECORD"
            else _FIELD_LIST_TYPES[field["type"]]
        )
        mode = field.get("mode")
        column = next(
            (name for name, key in _JSON_KEYS.items() if key == field["name"]),
            field["name"].lower(),
        )
        schema.add(
            column,
            ArrayType(kind) if mode == "REPEATED" else kind,
            nullable=mode != "REQUIRED",
        )
    return schema


# Taxonomy

_ASSEMBLY = struct(
    accession=TEXT, species=TEXT, view_in_browser=TEXT, annotation=struct(gtf=TEXT)
)
CATALOG = struct(tax_id=LONG, annotation_complete=TEXT, annotation=ArrayType(_ASSEMBLY))
TAXON_XML = struct(tax_id=LONG, xml_text=TEXT)
BACKBONE = struct(
    usagekey=LONG,
    canonicalname=TEXT,
    scientificname=TEXT,
    taxonrank=TEXT,
    taxonomicstatus=TEXT,
    acceptedusagekey=LONG,
    parentkey=LONG,
)

_GENOME = struct(accession=TEXT, species=TEXT, tax_id=LONG)
_NAME_MATCH = struct(
    gbif_usagekey=LONG,
    gbif_matchtype=TEXT,
    gbif_rank=TEXT,
    gbif_scientificname=TEXT,
    gbif_status=TEXT,
    gbif_confidence=LONG,
)
TAXON = struct(tax_id=TEXT, accession=TEXT, species=TEXT)
LINEAGE = uniform(["scientificname", *RANK_COLUMNS, "ena_error", "ena_warning"], TEXT)
CHECKED_TAXON = struct(TAXON, LINEAGE, _NAME_MATCH, gbif_acceptedusagekey=LONG)
GATE_LOG = struct(TAXON, _NAME_MATCH, date_seen=TIMESTAMP, status=TEXT)
TAXONOMY = with_required_fields(
    struct(_GENOME, uniform(["scientificname", *RANK_COLUMNS], TEXT), _NAME_MATCH),
    *_GENOME.names,
)
PROVENANCE = with_required_fields(
    uniform(
        ["tax_id", "accession", "portal_url", "gtf_url", "browser_url", "gbif_url"],
        TEXT,
    ),
    "tax_id",
    "accession",
)

# Occurrences

RECORD_DETAILS = struct(
    geodeticdatum=TEXT,
    elevation=DOUBLE,
    eventdate=TEXT,
    countrycode=TEXT,
    gadm=uniform([f"level{level}" for level in range(4)], struct(name=TEXT, gid=TEXT)),
    basisofrecord=TEXT,
    datasetkey=TEXT,
    occurrenceid=TEXT,
    gbifid=TEXT,
    institutioncode=TEXT,
    collectioncode=TEXT,
    catalognumber=TEXT,
    license=TEXT,
    iucnredlistcategory=TEXT,
)
OCCURRENCE_EXPORT = struct(
    uniform(LOCATION_COLUMNS, DOUBLE),
    RECORD_DETAILS,
    lastinterpreted=TIMESTAMP,
    taxonkey=LONG,
    specieskey=LONG,
    species=TEXT,
    occurrencestatus=TEXT,
    hascoordinate=BOOLEAN,
    hasgeospatialissue=BOOLEAN,
)

_IDENTIFICATION = struct(
    accession=TEXT, tax_id=TEXT, species=TEXT, gbif_usagekey=LONG, gbif_species=TEXT
)
_SOURCE_METADATA = struct(file_name=TEXT, run_ts=TIMESTAMP)
OCCURRENCE = struct(_IDENTIFICATION, uniform(LOCATION_COLUMNS, DOUBLE), RECORD_DETAILS)
# Before cleaning, coordinates and uncertainty are whatever text the publisher sent.
RAW_RECORD = struct(_IDENTIFICATION, uniform(LOCATION_COLUMNS, TEXT), RECORD_DETAILS)
RAW_OCCURRENCE = struct(_SOURCE_METADATA, RAW_RECORD)
RAW_COUNTS = struct(file_name=TEXT, tax_id=TEXT, n_occurrences=LONG)
CLEANED_OCCURRENCE = struct(_SOURCE_METADATA, OCCURRENCE)
QUARANTINE = struct(RAW_OCCURRENCE, verdict=TEXT)
RANGE = with_required_fields(
    struct(accession=TEXT, species=TEXT, range_km2=DOUBLE, note=TEXT), "accession"
)

# Climate and regions

STATISTICS = uniform(["mean", "sd", "median", "p5", "p95", "min", "max"], DOUBLE)
REGION_LIST = struct(count=LONG, values=ArrayType(TEXT))


def annotated(
    variables: Sequence[str] = CLIMATE_VARIABLES,
    fields: Sequence[str] = REGION_FIELDS,
    regions: str = REGIONS,
) -> StructType:
    """An annotated record with the given climate variables and region fields."""
    return struct(
        _GENOME,
        occurrenceid=TEXT,
        **dict.fromkeys([LATITUDE, LONGITUDE], DOUBLE),
        **{
            CLIMATE: uniform(variables, DOUBLE),
            regions: uniform(fields, ArrayType(TEXT)),
        },
    )


def summary(
    variables: Sequence[str] = CLIMATE_VARIABLES, fields: Sequence[str] = REGION_FIELDS
) -> StructType:
    """The nested summary of one accession with the given climate variables and region fields."""
    nested = {
        CLIMATE: uniform(variables, STATISTICS),
        REGIONS: uniform(fields, REGION_LIST),
    }
    return with_required_fields(struct(_GENOME, **nested), *_GENOME.names)


ANNOTATED = annotated()
SUMMARY = summary()

# Map layers

RING = ArrayType(struct(lon=DOUBLE, lat=DOUBLE))
POLYGONS = struct(
    feature_id=LONG,
    layer=TEXT,
    realm=TEXT,
    biome_name=TEXT,
    eco_name=TEXT,
    rings=ArrayType(RING),
)
COUNTRY_POINTS = struct(countrycode=TEXT, lat=DOUBLE, lon=DOUBLE)
CLIMATE_CELLS = struct(
    struct(cell_row=LONG, cell_col=LONG), uniform(CLIMATE_VARIABLES, DOUBLE)
)

# Gene files and stored runs

GENE_LINES = struct(accession=TEXT, line_no=LONG, line_text=TEXT)
GENE_MANIFEST = struct(TAXON, gtf_path=TEXT, gtf_url=TEXT)
GENES = with_required_fields(
    uniform(["accession", "record_type", *GENE_ATTRIBUTES], TEXT), "accession"
)
FILE_LINES = struct(file_path=TEXT, line_no=LONG, line_text=TEXT)
