-- uses: taxonomy_job, name_alternatives
SELECT tax_id, accession, species, scientificname, ena_error,
    gbif_matchtype, gbif_confidence, gbif_usagekey, gbif_acceptedusagekey, COLUMNS('alternative_.*')
FROM taxonomy_job LEFT JOIN (
    SELECT scientificname,
        list(usagekey ORDER BY choice_no) AS alternative_keys,
        list(canonicalname ORDER BY choice_no) AS alternative_names,
        list(taxonomicstatus ORDER BY choice_no) AS alternative_statuses,
        list(edit_distance ORDER BY choice_no) AS alternative_distances
    FROM name_alternatives GROUP BY 1
) USING (scientificname)
WHERE status = 'to_check'
