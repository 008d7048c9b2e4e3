SELECT country_code, object_type, osm_id, coalesce(arriving.internal_id, held.internal_id) AS internal_id,
    CASE WHEN held.name IS NULL THEN 'name_added' WHEN arriving.name IS NULL THEN 'name_deleted' ELSE 'name_changed' END AS flag_type,
    held.name AS old_value, arriving.name AS new_value
FROM store_objects AS held FULL JOIN dump_objects AS arriving USING (country_code, object_type, osm_id)
WHERE held.name IS DISTINCT FROM arriving.name
    AND object_type IN ('state', 'city', 'street', 'natural_feature')
    AND country_code IN (SELECT country_code FROM dump_objects)
