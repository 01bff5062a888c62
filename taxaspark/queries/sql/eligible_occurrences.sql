-- uses: latest_versions
SELECT gbifid, lastinterpreted, taxonkey, specieskey, basisofrecord FROM latest_versions WHERE is_eligible
