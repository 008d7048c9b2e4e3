WITH cities_with_streets AS (
    SELECT DISTINCT country_code, city_osm_id AS osm_id, true AS has_streets FROM dump_objects WHERE object_type = 'street'
)
SELECT internal_id, country_code, object_type,
    CASE
        WHEN name IS NULL OR NOT regexp_matches(name, '\p{L}') THEN 2
        WHEN length(name) < 3 OR regexp_matches(name, '\p{Cc}') OR (object_type = 'city' AND has_streets IS NULL) THEN 1
        ELSE 0
    END AS validation_status,
    CAST(1 - validation_status / 2 AS DOUBLE) AS validation_score
FROM dump_objects LEFT JOIN cities_with_streets USING (country_code, osm_id)
WHERE object_type IN ('state', 'city', 'street', 'natural_feature')
