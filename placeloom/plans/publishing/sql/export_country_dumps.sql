WITH written AS (
    SELECT country_code, object_type AS table_name, internal_id FROM dump_objects
    UNION ALL SELECT country_code, 'object_registry', internal_id FROM dump_objects
    UNION ALL SELECT country_code, 'alias_osm', min(internal_id) FROM dump_objects GROUP BY country_code, osm_id
), all_tables AS (
    SELECT country_code, unnest([
        'country', 'state', 'city', 'street', 'building', 'natural_feature', 'postcode', 'object_registry', 'alias_osm'
    ]) AS table_name
    FROM (SELECT DISTINCT country_code FROM dump_objects)
)
SELECT country_code, table_name, count(internal_id) AS n_rows,
    min(internal_id) AS min_internal_id, max(internal_id) AS max_internal_id
FROM all_tables LEFT JOIN written USING (country_code, table_name)
GROUP BY ALL
