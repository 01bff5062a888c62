-- uses: latest_versions
SELECT gbifid, lastinterpreted, taxonkey, specieskey, decimallatitude, decimallongitude, coordinateuncertaintyinmeters,
    datasetkey
FROM latest_versions
WHERE is_eligible
