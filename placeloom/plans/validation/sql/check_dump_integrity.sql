WITH links AS (
    SELECT internal_id, country_code,
        unnest(['country', 'state', 'city', 'county', 'district']) AS link,
        unnest(['country', 'state', 'city', 'city', 'city']) AS object_type,
        unnest([country_osm_id, state_osm_id, city_osm_id, county_osm_id, district_osm_id]) AS osm_id
    FROM dump_objects
), violations AS (
    SELECT internal_id, 'unknown_' || link AS violation
    FROM links ANTI JOIN dump_objects USING (country_code, object_type, osm_id)
    WHERE osm_id IS NOT NULL
    UNION ALL
    SELECT internal_id, if(compact_id IS NULL, 'missing_compact_id', 'repeated_compact_id')
    FROM dump_objects
    WHERE object_type IN ('street', 'building')
    QUALIFY compact_id IS NULL OR count(*) OVER (PARTITION BY country_code, object_type, compact_id) > 1
    UNION ALL
    SELECT internal_id, 'missing_name' FROM dump_objects WHERE object_type = 'street' AND name IS NULL
    UNION ALL
    SELECT internal_id, 'missing_postcode' FROM dump_objects WHERE object_type = 'postcode' AND postcode IS NULL
    UNION ALL
    SELECT house.internal_id, 'unknown_street'
    FROM dump_objects AS house
    ANTI JOIN dump_objects AS street
        ON street.object_type = 'street' AND street.country_code = house.country_code AND street.compact_id = house.street_id
    WHERE house.object_type = 'building'
)
SELECT internal_id, violation, country_code, object_type FROM violations JOIN dump_objects USING (internal_id)
