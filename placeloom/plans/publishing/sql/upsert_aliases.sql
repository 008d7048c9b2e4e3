WITH known AS (
    SELECT osm_id, max(internal_id) AS old_id FROM store_objects GROUP BY osm_id
), offered AS (
    SELECT osm_id, first(internal_id ORDER BY country_code DESC, internal_id) AS new_id FROM dump_objects GROUP BY osm_id
)
SELECT osm_id, coalesce(new_id, old_id) AS internal_id, old_id AS previous_internal_id,
    CASE WHEN old_id IS NULL THEN 'inserted' WHEN new_id != old_id THEN 'updated' ELSE 'unchanged' END AS change
FROM known FULL JOIN offered USING (osm_id)
