-- uses: missed_species
SELECT * EXCLUDE (stage) FROM missed_species WHERE stage = 'cleaning'
