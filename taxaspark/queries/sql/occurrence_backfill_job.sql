-- uses: species_file_lines
WITH docs AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(t AS DOUBLE) END
        FOR t IN json_extract_string(
            doc, ['gbif_usageKey', 'decimalLatitude', 'decimalLongitude', 'coordinateUncertaintyInMeters', 'elevation'])
    ] AS numbers
    FROM species_file_lines WHERE stage = 'cleaned' AND doc IS NOT NULL
)
SELECT window_start, run_ts, doc ->> 'gbifID' AS gbifid, doc ->> 'accession' AS accession, doc ->> 'tax_id' AS tax_id,
    doc ->> 'species' AS species, numbers[1]::BIGINT AS gbif_usagekey, numbers[2] AS decimallatitude,
    numbers[3] AS decimallongitude, numbers[4] AS coordinateuncertaintyinmeters, numbers[5] AS elevation,
    doc ->> 'eventDate' AS eventdate, doc ->> 'occurrenceID' AS occurrenceid,
        doc ->> '$.gadm.level0.gid' AS gadm_level0_gid,
    doc ->> '$.gadm.level1.name' AS gadm_level1_name,
    if(list_contains(json_keys(doc), 'license'), doc ->> 'license', doc ->> 'licence') AS license
FROM docs
