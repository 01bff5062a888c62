WITH RECURSIVE marks AS (
    SELECT DISTINCT file_name, gbifid, unnest([[occurrenceid], [
        translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR part IN [institutioncode, collectioncode, catalognumber]]]) AS mark
    FROM raw_occurrences
), links AS (
    SELECT DISTINCT file_name, a.gbifid AS here, b.gbifid AS there
    FROM marks a JOIN marks b USING (file_name, mark)
    WHERE a.gbifid <> b.gbifid AND len([part FOR part IN a.mark IF part <> '']) = len(a.mark)
), reach(file_name, here, there) AS (
    SELECT * FROM links
    UNION
    SELECT r.file_name, r.here, l.there FROM reach r JOIN links l ON l.file_name = r.file_name AND l.here = r.there
)
SELECT file_name, here AS gbifid, min(there) AS specimen_id, count(*) AS group_size FROM reach GROUP BY 1, 2
