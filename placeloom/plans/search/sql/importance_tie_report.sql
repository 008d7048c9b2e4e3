WITH counted AS (
    SELECT country_code, city_osm_id, importance, count(*) AS n
    FROM store_objects
    WHERE object_type = 'street' AND importance IS NOT NULL
    GROUP BY ALL
)
SELECT country_code, city_osm_id, CAST(sum(n) AS BIGINT) AS n_streets, count(*) AS n_values,
    first(importance ORDER BY n DESC, importance DESC) AS modal_importance, max(n) / sum(n) AS modal_share
FROM counted
GROUP BY ALL
