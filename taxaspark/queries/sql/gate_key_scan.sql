SELECT DISTINCT tax_id AS gated_id FROM gate_log WHERE tax_id IS NOT NULL
