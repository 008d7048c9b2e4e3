SELECT held.internal_id AS retired_id, arriving.internal_id AS successor_id, country_code, object_type, osm_id
FROM store_objects AS held LEFT JOIN dump_objects AS arriving USING (country_code, object_type, osm_id)
WHERE held.internal_id IS DISTINCT FROM arriving.internal_id AND country_code IN (SELECT country_code FROM dump_objects)
