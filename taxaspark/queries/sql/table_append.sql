SELECT * FROM gate_log WHERE tax_id IS NOT NULL AND accession IS NOT NULL AND species IS NOT NULL
