WITH paired AS (
    SELECT country_code, object_type, held.internal_id AS old_id, arriving.internal_id AS new_id,
        held.name != arriving.name AS renamed,
        pow(sin(radians(arriving.lat - held.lat) / 2), 2)
            + cos(radians(held.lat)) * cos(radians(arriving.lat)) * pow(sin(radians(arriving.lon - held.lon) / 2), 2) AS haversine
    FROM store_objects AS held FULL JOIN dump_objects AS arriving USING (country_code, object_type, osm_id)
    WHERE country_code IN (SELECT country_code FROM dump_objects)
)
SELECT country_code, object_type, count(old_id) AS n_stored, count(*) - count(old_id) AS n_added, count(*) - count(new_id) AS n_gone,
    count(*) FILTER (renamed) AS n_renamed,
    count(*) FILTER (haversine > pow(sin(500 / 6371008.8), 2)) AS n_moved,
    10 * n_gone > n_stored AS hold_back
FROM paired
GROUP BY country_code, object_type
