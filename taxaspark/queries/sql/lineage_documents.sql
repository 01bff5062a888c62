-- SQL has no XML parser, so this relies on the way the lineage service lays its answers out.
WITH uniform AS (
    SELECT tax_id, regexp_replace(regexp_replace(xml_text, '=''([^'']*)''', '="\1"', 'g'), '"></taxon>', '"/>',
        'g') AS xml_text
    FROM taxon_xml
), decoded AS (
    SELECT tax_id, replace(replace(xml_text, '&#215;', '×'), '&amp;', '&') AS xml,
        regexp_extract(xml_text, '<([A-Za-z_]+)', 1) AS root
    FROM uniform
), parts AS (
    SELECT tax_id,
        CASE WHEN root IS NULL OR NOT regexp_matches(xml, '(</' || root || '>|<' || root || '/>)\s*$')
            THEN 'Retry failed'
            WHEN NOT regexp_matches(xml, '<taxon[ />]') THEN 'Missing scientificName' END AS ena_error,
        regexp_extract(xml, '<taxon[ />][^>]*') AS head,
        regexp_extract(xml, '(?s)<taxon( [^>]*)?/>|<taxon.*?</taxon>') AS taxon
    FROM decoded
), nodes AS (
    SELECT tax_id, ena_error, if(ena_error IS NULL, head, NULL) AS head,
        if(ena_error IS NULL AND NOT contains(taxon, '<lineage'), 'Lineage parsing failed', NULL) AS ena_warning,
        [{'rank': regexp_extract(tag, ' rank="([^"]*)"', 1),
            'name': regexp_extract_all(tag, 'scientificName="([^"]*)"', 1)[1]}
            FOR tag IN regexp_extract_all(regexp_extract(taxon, '(?s)<lineage/>|<lineage>.*?</lineage>'),
                '<taxon [^>]*')
            IF ena_error IS NULL] AS ranks
    FROM parts
)
SELECT tax_id, regexp_extract_all(head, 'scientificName="([^"]*)"', 1)[1] AS scientificname,
    [r.name FOR r IN ranks IF r.rank = 'kingdom'][-1] AS kingdom,
    [r.name FOR r IN ranks IF r.rank = 'phylum'][-1] AS phylum,
    [r.name FOR r IN ranks IF r.rank = 'class'][-1] AS class_name,
    [r.name FOR r IN ranks IF r.rank = 'order'][-1] AS order_name,
    [r.name FOR r IN ranks IF r.rank = 'family'][-1] AS family,
    [r.name FOR r IN ranks IF r.rank = 'genus'][-1] AS genus,
    ena_error, ena_warning
FROM nodes
