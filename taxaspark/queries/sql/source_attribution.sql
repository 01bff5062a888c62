-- uses: cleaned_records
SELECT accession, datasetkey, license, count(*) AS n_records,
    count(*) / sum(count(*)) OVER (PARTITION BY accession) AS record_share,
    list_sort(list_distinct(list(nullif(institutioncode, '')))) AS institutions
FROM cleaned_records
WHERE accession IS NOT NULL
GROUP BY accession, datasetkey, license
