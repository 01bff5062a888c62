SELECT *, coalesce(basisofrecord IN ('PRESERVED_SPECIMEN', 'MATERIAL_SAMPLE') AND occurrencestatus = 'PRESENT'
    AND hascoordinate AND NOT hasgeospatialissue, false) AS is_eligible
FROM occurrence_export
