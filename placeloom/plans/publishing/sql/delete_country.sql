WITH deleted AS (
    SELECT * FROM store_objects WHERE country_code IN (SELECT country_code FROM dump_objects)
), remaining AS (
    SELECT *,
        object_type = 'natural_feature'
            AND EXISTS (FROM deleted WHERE deleted.object_type = 'city' AND deleted.osm_id = kept.city_osm_id) AS loses_city,
        object_type = 'natural_feature'
            AND EXISTS (FROM deleted WHERE deleted.object_type = 'state' AND deleted.osm_id = kept.state_osm_id) AS loses_state
    FROM store_objects AS kept
    WHERE country_code NOT IN (SELECT country_code FROM dump_objects) AND object_type NOT IN ('street', 'building')
)
SELECT country_code, object_type, osm_id, internal_id,
    if(loses_state, NULL, state_osm_id) AS state_osm_id, if(loses_city, NULL, city_osm_id) AS city_osm_id,
    loses_city OR loses_state AS detached
FROM remaining
