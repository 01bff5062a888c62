SELECT file_name, gbifid, species, decimallatitude, decimallongitude, coordinateuncertaintyinmeters,
    if(isfinite(elevation), elevation, NULL) AS elevation
FROM raw_occurrences
