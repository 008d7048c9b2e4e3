WITH streets AS (
    SELECT * FROM store_objects WHERE object_type = 'street'
    QUALIFY row_number() OVER (PARTITION BY country_code, compact_id ORDER BY internal_id) = 1
), parents AS (
    SELECT * FROM store_objects QUALIFY row_number() OVER (PARTITION BY object_type, osm_id ORDER BY internal_id) = 1
)
SELECT house.internal_id, house.country_code, country.name AS country_name, state.name AS state_name, city.name AS city_name,
    district.name AS district_name, street.name AS street_name, house.housenumber, house.unit, house.postcode,
    street.importance, house.lon, house.lat
FROM store_objects AS house
LEFT JOIN streets AS street ON street.country_code = house.country_code AND street.compact_id = house.street_id
LEFT JOIN parents AS district ON district.object_type = 'city' AND district.osm_id = street.district_osm_id
LEFT JOIN parents AS city ON city.object_type = 'city' AND city.osm_id = street.city_osm_id
LEFT JOIN parents AS state ON state.object_type = 'state' AND state.osm_id = city.state_osm_id
LEFT JOIN parents AS country ON country.object_type = 'country' AND country.osm_id = state.country_osm_id
WHERE house.object_type = 'building'
