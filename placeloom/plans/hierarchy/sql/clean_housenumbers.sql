WITH numbers AS (
    SELECT country_code, 'building' AS source, osm_id, housenumber AS raw FROM imp_buildings WHERE housenumber IS NOT NULL
    UNION SELECT country_code, 'point', osm_id, kind FROM imp_points WHERE layer = 'housenumber'
)
SELECT *, ltrim(trim(raw, '"'' '), '#№') AS cleaned, regexp_matches(cleaned, '^[0-9]') AS usable
FROM numbers
