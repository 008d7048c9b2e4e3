SELECT country_code, substr(lower(name), 1, n_typed) AS typed,
    CAST(row_number() OVER (PARTITION BY country_code, typed ORDER BY importance DESC NULLS LAST, internal_id) AS INTEGER) AS suggestion_rank,
    internal_id, name, city_osm_id, importance
FROM store_objects, unnest(range(1, least(length(name), 3) + 1)) AS lengths (n_typed)
WHERE object_type = 'street' AND name IS NOT NULL
QUALIFY suggestion_rank <= 10
