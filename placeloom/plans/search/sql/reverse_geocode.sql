WITH places AS (
    SELECT place_id, 6378137 * radians(lon) AS x, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y FROM gazetteer
), houses AS (
    SELECT *, 6378137 * radians(lon) AS x, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
    FROM store_objects
    WHERE object_type = 'building'
), closest AS (
    SELECT place_id, internal_id, country_code, street_id AS compact_id, housenumber, postcode,
        sqrt(pow(houses.x - places.x, 2) + pow(houses.y - places.y, 2)) AS apart
    FROM places JOIN houses ON houses.x BETWEEN places.x - 401 AND places.x + 401
    WHERE apart <= 400
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY apart, internal_id) = 1
), streets AS (
    SELECT country_code, compact_id, name FROM store_objects WHERE object_type = 'street'
    QUALIFY row_number() OVER (PARTITION BY country_code, compact_id ORDER BY internal_id) = 1
)
SELECT place_id, internal_id AS building_internal_id, name AS street_name, housenumber, postcode, apart AS "distance"
FROM places LEFT JOIN closest USING (place_id) LEFT JOIN streets USING (country_code, compact_id)
