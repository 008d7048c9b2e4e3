WITH elements AS (
    SELECT country_code, 'node' AS kind, node_id AS element_id, map_entries(tags) AS entries FROM map_nodes
    UNION ALL SELECT country_code, 'way', way_id, map_entries(tags) FROM map_ways
    UNION ALL SELECT country_code, 'relation', relation_id, map_entries(tags) FROM map_relations
), judged AS (
    SELECT DISTINCT country_code, kind, element_id, entry.key || '=' || entry.value AS tag,
        regexp_matches(entry.key, '^((source|fixme|FIXME|note|todo|created_by)$|(source|tiger|gnis|nhd|is_in):)') AS rejected
    FROM elements, unnest(entries) AS listed (entry)
)
SELECT country_code, kind, element_id,
    coalesce(list(tag ORDER BY tag) FILTER (NOT rejected), []) AS tag_list,
    CAST(count(*) FILTER (rejected) AS INTEGER) AS n_dropped
FROM judged
GROUP BY ALL
