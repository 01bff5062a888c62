"""Scientific names and higher ranks from the lineage service's XML documents."""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from taxaspark.functions.numbers import total
from taxaspark.functions.text import is_non_empty
from taxaspark.operators.catalog import (
    is_annotation_complete,
    tax_id_as_string,
    get_validated_taxa,
    with_gated_flag,
)
from taxaspark.operators.relational import computed_once, repartition_small_scan
from taxaspark.schemas import LINEAGE, RANK_COLUMNS

# Possible values of ``ena_error`` and ``ena_warning``.
NO_TAX_ID = "Missing tax_id"
NO_DOCUMENT = "Retry failed"
NO_TAXON = "Missing scientificName"
NO_LINEAGE = "Lineage parsing failed"

_LINEAGE_ARROW_TYPE = to_arrow_type(LINEAGE)


def _parse_document(xml_text: str | None) -> dict[str, str | None]:
    try:
        taxon = ElementTree.fromstring(xml_text or "").find("taxon")
    except ElementTree.ParseError:
        return {"ena_error": NO_DOCUMENT}
    if taxon is None:
        return {"ena_error": NO_TAXON}
    names_by_rank = {
        node.get("rank"): node.get("scientificName")
        for node in taxon.iterfind("lineage[1]/taxon")
    }
    return {
        "scientificname": taxon.get("scientificName"),
        "ena_warning": NO_LINEAGE if taxon.find("lineage") is None else None,
        **{
            column: names_by_rank.get(column.removesuffix("_name"))
            for column in RANK_COLUMNS
        },
    }


# Use a UDF because ``from_xml`` ignores case and accepts malformed documents, while ``xpath`` fails the job on them.
@arrow_udf(LINEAGE)
def _parse_documents(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_document(text) for text in texts.to_pylist()], _LINEAGE_ARROW_TYPE
    )


def enrich_with_lineage(taxa: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``scientificname`` and six ranks to taxa. All rows are kept; lookup failures are reported in ``ena_error``.

    Only the requested documents are parsed, once each, even if a taxon appears in multiple rows.
    """
    requested_ids = taxa.select(tax_id_as_string().alias("document_id")).distinct()
    xml_docs = documents.select(
        tax_id_as_string().alias("document_id"), "xml_text"
    ).join(requested_ids, "document_id", "left_semi")
    parsed = computed_once(
        repartition_small_scan(xml_docs), lineage=_parse_documents("xml_text")
    ).drop("xml_text")
    error = (
        when(~is_non_empty(tax_id_as_string()), NO_TAX_ID)
        .when(col("document_id").isNull(), NO_DOCUMENT)
        .otherwise(col("lineage.ena_error"))
    )
    lineage_cols = [
        (error if name == "ena_error" else col("lineage")[name]).alias(name)
        for name in LINEAGE.names
    ]
    return taxa.join(
        parsed.hint("merge"), tax_id_as_string() == col("document_id"), "left"
    ).select(*taxa.columns, *lineage_cols)


def compute_lineage_coverage(
    catalog: DataFrame, documents: DataFrame, gate: DataFrame
) -> DataFrame:
    """Count catalogued, annotation-complete and validated taxa per lineage, from root (depth 0) to family (depth 5)."""
    rollup_cols = RANK_COLUMNS[:-1]
    taxa = enrich_with_lineage(
        catalog.select("tax_id", is_annotation_complete().alias("is_done")), documents
    )
    genus_counts = (
        with_gated_flag(taxa, get_validated_taxa(gate), "is_validated")
        .groupBy(*RANK_COLUMNS)
        .agg(
            count("*").alias("n_taxa"),
            count_if("is_done").alias("n_done"),
            count_if("is_validated").alias("n_validated"),
        )
    )
    totals = [total(name).alias(name) for name in ("n_taxa", "n_done", "n_validated")]
    depth = (len(rollup_cols) - bit_count(grouping_id())).cast("long").alias("depth")
    # Add an all-null row so the rollup emits the root even for an empty catalog. It does not affect any count.
    padded = genus_counts.unionByName(
        genus_counts.sparkSession.range(1).drop("id"), allowMissingColumns=True
    )
    coverage = padded.rollup(*rollup_cols).agg(
        depth, *totals, count_distinct("genus").alias("n_genera")
    )
    return coverage.where("depth = 0 OR n_taxa > 0").select(
        "depth", *rollup_cols, "n_taxa", "n_done", "n_validated", "n_genera"
    )
