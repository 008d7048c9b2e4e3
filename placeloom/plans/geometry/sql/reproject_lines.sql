SELECT DISTINCT country_code, layer, osm_id, CAST(nth AS INTEGER) AS vertex_index,
    degrees(way[nth + 1].x / 6378137) AS lon,
    degrees(2 * atan(exp(way[nth + 1].y / 6378137)) - pi() / 2) AS lat
FROM imp_lines, unnest(range(len(way))) AS positions (nth)
