-- uses: latest_annotation
SELECT tax_id, accession, species, n_annotations
FROM latest_annotation JOIN genome_catalog USING (tax_id)
WHERE annotation_complete = 'Done'
