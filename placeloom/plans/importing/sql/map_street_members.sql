SELECT DISTINCT country_code, relation_id AS rel_osm_id, CAST(nth AS INTEGER) AS member_index,
    members[nth + 1].ref_id AS member_osm_id, members[nth + 1].member_role AS member_role,
    tags['name'] AS name, tags['addr:postcode'] AS addr_postcode
FROM map_relations, unnest(range(len(members))) AS positions (nth)
WHERE tags['type'] IN ('associatedStreet', 'street')
