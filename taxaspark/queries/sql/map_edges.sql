SELECT feature_id, layer, here.lon AS x1, here.lat AS y1, there.lon AS x2, there.lat AS y2
FROM (
    SELECT feature_id, layer, unnest(ring[:-2]) AS here, unnest(ring[2:]) AS there
    FROM (SELECT feature_id, layer, unnest(rings) AS ring FROM map_polygons)
)
