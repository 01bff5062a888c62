-- uses: gene_features
SELECT accession, record_type,
    [i[2] FOR i IN items IF i[1] = 'gene_id'][-1] AS gene_id,
    [i[2] FOR i IN items IF i[1] = 'gene_version'][-1] AS gene_version,
    [i[2] FOR i IN items IF i[1] = 'gene_source'][-1] AS gene_source,
    [i[2] FOR i IN items IF i[1] = 'gene_biotype'][-1] AS gene_biotype,
    [i[2] FOR i IN items IF i[1] = 'transcript_id'][-1] AS transcript_id,
    [i[2] FOR i IN items IF i[1] = 'transcript_version'][-1] AS transcript_version,
    [i[2] FOR i IN items IF i[1] = 'transcript_source'][-1] AS transcript_source,
    [i[2] FOR i IN items IF i[1] = 'transcript_biotype'][-1] AS transcript_biotype,
    [i[2] FOR i IN items IF i[1] = 'tag'][-1] AS tag,
    [i[2] FOR i IN items IF i[1] = 'exon_number'][-1] AS exon_number,
    [i[2] FOR i IN items IF i[1] = 'exon_id'][-1] AS exon_id,
    [i[2] FOR i IN items IF i[1] = 'exon_version'][-1] AS exon_version,
    [i[2] FOR i IN items IF i[1] = 'protein_id'][-1] AS protein_id,
    [i[2] FOR i IN items IF i[1] = 'protein_version'][-1] AS protein_version,
    [i[2] FOR i IN items IF i[1] = 'gene_name'][-1] AS gene_name
FROM gene_features
