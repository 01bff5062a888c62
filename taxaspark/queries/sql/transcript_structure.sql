-- uses: gene_features
WITH exons AS (
    SELECT DISTINCT accession, [i[2] FOR i IN items IF i[1] = 'gene_id'][-1] AS gene_id,
        [i[2] FOR i IN items IF i[1] = 'transcript_id'][-1] AS transcript_id,
        try_cast(start_text AS BIGINT) AS first_base, try_cast(end_text AS BIGINT) AS last_base
    FROM gene_features
    WHERE record_type = 'exon' AND regexp_full_match(start_text, '[0-9]{1,12}')
        AND regexp_full_match(end_text, '[0-9]{1,12}')
), transcripts AS (
    SELECT accession, gene_id, transcript_id, count(*) AS n_exons,
        sum(last_base - first_base + 1)::BIGINT AS exon_bases,
        max(last_base) - min(first_base) + 1 AS span_bases
    FROM exons
    WHERE gene_id IS NOT NULL AND transcript_id IS NOT NULL AND first_base <= last_base
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY accession, gene_id ORDER BY exon_bases DESC, transcript_id) = 1 AS is_longest
FROM transcripts
