"""Parse, validate and summarize gene annotation (GTF) files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    reverse,
    size,
    split,
    struct,
    transform,
    trim,
    try_divide,
    try_element_at,
    when,
)

from taxaspark.functions.numbers import total
from taxaspark.functions.text import is_non_empty, collapse_whitespace, strip
from taxaspark.operators.relational import (
    unpivot_values,
    computed_once,
    top_n_per_key,
    union_all,
    repartition_small_scan,
)
from taxaspark.schemas import GENE_ATTRIBUTES
from taxaspark.workspace import prepare_lookup_table, materialize

SUCCESS = "SUCCESS"
EMPTY = "EMPTY"
FAILED = "FAILED"
PROTEIN_CODING = "protein_coding"

_FIELD_COUNT = 9
_TYPE_FIELD = 2
_START_FIELD = 3
_END_FIELD = 4
_ATTRIBUTE_FIELD = 8

# Record type -> (feature ID attribute, output count column).
_COUNTED_FEATURES = {
    "gene": ("gene_id", "n_genes"),
    "transcript": ("transcript_id", "n_transcripts"),
    "exon": ("exon_id", "n_exons"),
    "CDS": ("protein_id", "n_proteins"),
}


def _with_fields(lines: DataFrame) -> DataFrame:
    line = col("line_text")
    # Fast path: nearly all lines start with a sequence name and end with a semicolon, so they need no stripping.
    stripped = when(
        line.endswith(";") & F.ascii(line).between(ord("!"), ord("~")), line
    ).otherwise(strip(line))
    return computed_once(lines, fields=split(stripped, "\t", _FIELD_COUNT + 1)).drop(
        "line_text"
    )


def _is_feature() -> Column:
    return (size("fields") >= _FIELD_COUNT) & ~get("fields", 0).startswith("#")


def parse_gtf_features(lines: DataFrame) -> DataFrame:
    """Split GTF feature lines into columns, skipping blank lines, comments and lines with too few fields."""
    fields = col("fields")
    return (
        _with_fields(repartition_small_scan(lines))
        .filter(_is_feature())
        .select(
            "accession",
            get(fields, _TYPE_FIELD).alias("record_type"),
            get(fields, _START_FIELD).alias("start_text"),
            get(fields, _END_FIELD).alias("end_text"),
            get(fields, _ATTRIBUTE_FIELD).alias("attributes"),
        )
    )


def parse_gtf_attributes(features: DataFrame) -> DataFrame:
    """Replace ``attributes`` with one column per known key, removing quotes. Duplicate keys use the last value.

    Only semicolon-delimited items with exactly two tokens are parsed, so values containing spaces are dropped.
    """
    items = reverse(split(collapse_whitespace(col("attributes")), ";"))
    keys = expr(
        "transform(items, item -> if(substring_index(item, ' ', 2) = item, left(item, instr(item, ' ')), NULL))"
    )
    value_exprs = [
        f"""replace(substr(get(items, int(array_position(keys, '{key} ')) - 1), {len(key) + 2}), '"', '') AS {key}"""
        for key in GENE_ATTRIBUTES
    ]
    with_items = computed_once(
        features, items=transform(items, lambda item: trim(item))
    )
    return computed_once(with_items, keys=keys).selectExpr(
        *features.drop("attributes").columns, *value_exprs
    )


def parse_gene_rows(lines: DataFrame, record_type: str | None = None) -> DataFrame:
    """Parse GTF lines into gene table rows, optionally filtering by ``record_type`` before parsing attributes."""
    features = parse_gtf_features(lines).drop("start_text", "end_text")
    return parse_gtf_attributes(
        features.filter(col("record_type") == record_type) if record_type else features
    )


def parse_gtf_lines(lines: DataFrame) -> DataFrame:
    """Parse every line into a gene table row, splitting it only once. Non-feature lines get a null ``record_type``.

    ``is_break`` flags rows with null ``line_text``, which indicate an interrupted read.
    """
    parsed = _with_fields(lines).select(
        "accession",
        col("fields").isNull().alias("is_break"),
        when(_is_feature(), get("fields", _TYPE_FIELD)).alias("record_type"),
        when(_is_feature(), get("fields", _ATTRIBUTE_FIELD)).alias("attributes"),
    )
    return parse_gtf_attributes(parsed)


def get_linked_accessions(catalog: DataFrame) -> DataFrame:
    """Return the accessions of all catalog assemblies that have a GTF URL, including older assemblies."""
    assemblies = catalog.select(explode("annotation").alias("assembly"))
    has_gtf = is_non_empty(col("assembly.accession")) & is_non_empty(
        col("assembly.annotation.gtf")
    )
    return assemblies.filter(has_gtf).select("assembly.accession")


def compute_gtf_file_status(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the load status (``SUCCESS``, ``EMPTY`` or ``FAILED``) of each accession in ``manifest`` or ``lines``.

    A row with null ``line_text`` indicates an interrupted read.
    """
    counts = (
        _with_fields(repartition_small_scan(lines))
        .groupBy("accession")
        .agg(
            count("fields").alias("n_lines"),
            count_if(_is_feature()).alias("n_loaded"),
            count_if(col("fields").isNull()).alias("n_breaks"),
        )
    )
    status = (
        when((total("n_lines") == 0) | (total("n_breaks") > 0), FAILED)
        .when(total("n_loaded") == 0, EMPTY)
        .otherwise(SUCCESS)
    )
    return (
        union_all(counts, manifest.select("accession"))
        .groupBy("accession")
        .agg(
            status.alias("status"),
            total("n_lines").alias("n_lines"),
            total("n_loaded").alias("n_loaded"),
        )
    )


def count_features_by_biotype(genes: DataFrame) -> DataFrame:
    """Count distinct genes, transcripts, exons and proteins per accession and gene biotype."""
    record_type = col("record_type")
    group_cols = ["accession", "gene_biotype"]
    feature_id = coalesce(
        *(
            when(record_type == name, col(id_col))
            for name, (id_col, _) in _COUNTED_FEATURES.items()
        )
    )
    features = genes.groupBy(
        *group_cols, record_type, feature_id.alias("feature_id")
    ).count()
    counts = [
        count(when(record_type == name, col("feature_id"))).alias(count_col)
        for name, (_, count_col) in _COUNTED_FEATURES.items()
    ]
    per_biotype = features.groupBy(*group_cols).agg(
        F.sum("count").alias("n_rows"), *counts
    )
    total_genes = expr("sum(n_genes) OVER (PARTITION BY accession)")
    return per_biotype.withColumn("gene_share", try_divide("n_genes", total_genes))


def summarize_transcripts(lines: DataFrame) -> DataFrame:
    """Compute exon count, total exon length and span per transcript, and flag each gene's longest transcript."""
    transcript_key = ["accession", "gene_id", "transcript_id"]
    gene_key = ["accession", "gene_id"]
    start, end = col("start"), col("end")

    def parse_position(col_name: str) -> Column:
        return when(
            col(col_name).rlike(r"\A[0-9]{1,12}\z"), col(col_name).try_cast("long")
        )

    exons = parse_gtf_attributes(
        parse_gtf_features(lines).filter("record_type = 'exon'")
    )
    exons = computed_once(
        exons, start=parse_position("start_text"), end=parse_position("end_text")
    )
    transcripts = materialize(
        exons.select(*transcript_key, start, end)
        .dropna()
        .filter(start <= end)
        .distinct()
        .groupBy(*transcript_key)
        .agg(
            count("*").alias("n_exons"),
            F.sum(end - start + 1).alias("exon_bases"),
            (F.max(end) - F.min(start) + 1).alias("span_bases"),
        )
    )
    longest = top_n_per_key(
        transcripts, gene_key, [desc("exon_bases"), "transcript_id"]
    )
    flagged = transcripts.join(
        longest.select(*transcript_key, lit(True).alias("is_longest")),
        transcript_key,
        "left",
    )
    return flagged.fillna({"is_longest": False})


def check_gtf_integrity(genes: DataFrame) -> DataFrame:
    """Report duplicate genes, IDs with no defining line and transcripts without exons. Valid files yield no rows."""
    id_cols = {
        level: [col(f"{level}_id").alias("feature_name")]
        for level in ("gene", "transcript")
    }
    features = (
        genes.select("accession", "record_type", unpivot_values("level", id_cols))
        .filter(col("feature_name").isNotNull())
        .groupBy("accession", "level", "feature_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("record_type") == col("level")).alias("n_defining"),
            count_if(col("record_type") == "exon").alias("n_exons"),
        )
    )
    is_gene = col("level") == "gene"
    problem = (
        when(col("n_defining") == 0, concat(lit("missing_"), "level"))
        .when(is_gene & (col("n_defining") > 1), "repeated_gene")
        .when(~is_gene & (col("n_exons") == 0), "no_exons")
    )
    return features.select(
        "accession", problem.alias("problem"), "feature_name", "n_rows"
    ).dropna(subset=["problem"])


def diff_latest_releases(catalog: DataFrame, genes: DataFrame) -> DataFrame:
    """Return the genes added, removed or changed between the two latest assemblies of each taxon."""
    definitions = materialize(
        genes.filter("record_type = 'gene' AND gene_id IS NOT NULL")
        .groupBy("accession", "gene_id")
        .agg(
            struct(
                F.max("gene_version").alias("version"),
                F.max("gene_biotype").alias("biotype"),
            ).alias("gene")
        )
    )
    sides = {"old": -2, "new": -1}
    accession_cols = [
        try_element_at("annotation", lit(i)).accession.alias(f"{side}_accession")
        for side, i in sides.items()
    ]
    releases = catalog.select("tax_id", *accession_cols)
    loaded_accessions = definitions.select("accession").distinct()
    for side in sides:
        releases = releases.join(
            loaded_accessions, col(f"{side}_accession") == col("accession"), "left_semi"
        )
    releases = prepare_lookup_table(releases)

    join_keys = ["tax_id", "gene_id", "old_accession", "new_accession"]
    old_genes, new_genes = (
        definitions.join(releases, col("accession") == col(f"{side}_accession")).select(
            *join_keys, col("gene").alias(side)
        )
        for side in sides
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    detail_cols = [
        col(side)[field].alias(f"{side}_{field}")
        for field in ("version", "biotype")
        for side in sides
    ]
    changes = old_genes.join(new_genes, join_keys, "full").filter(~old.eqNullSafe(new))
    return changes.select(*join_keys, change_type.alias("change_type"), *detail_cols)


def count_genes(genes: DataFrame) -> DataFrame:
    """Count distinct genes and protein-coding genes per accession. Accessions without genes are omitted."""
    distinct_genes = (
        genes.filter("record_type = 'gene' AND gene_id IS NOT NULL")
        .groupBy("accession", "gene_id")
        .agg(bool_or(col("gene_biotype") == PROTEIN_CODING).alias("is_coding"))
    )
    return distinct_genes.groupBy("accession").agg(
        count("*").alias("n_genes"), count_if("is_coding").alias("n_coding_genes")
    )
