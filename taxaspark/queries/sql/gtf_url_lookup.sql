-- uses: latest_annotation
SELECT tax_id, accession, species, gtf_url
FROM latest_annotation
WHERE gtf_url <> '' AND tax_id::VARCHAR IN (SELECT tax_id FROM gate_log WHERE status = 'validated')
