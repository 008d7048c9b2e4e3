WITH numbers AS (
    SELECT country_code, street_id AS compact_id, housenumber, count(*) AS n, regexp_extract(housenumber, '^[0-9]+') AS digits
    FROM store_objects
    WHERE object_type = 'building'
    GROUP BY country_code, street_id, housenumber
), lists AS (
    SELECT country_code, compact_id, sum(n) AS n,
        list(housenumber ORDER BY digits = '', lpad(digits, 1000, '0'), housenumber) FILTER (housenumber IS NOT NULL) AS numbers
    FROM numbers
    GROUP BY ALL
)
SELECT internal_id, country_code, name, CAST(coalesce(n, 0) AS BIGINT) AS n_buildings, coalesce(numbers, []) AS housenumbers
FROM store_objects LEFT JOIN lists USING (country_code, compact_id)
WHERE object_type = 'street'
