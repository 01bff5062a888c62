SELECT DISTINCT tax_id, accession, species, gbif_usagekey, gbif_matchtype, gbif_confidence, gbif_scientificname,
    gbif_status, gbif_rank, date_seen
FROM gate_log
WHERE status = 'to_check' AND species IS NOT NULL
