SELECT internal_id, entry.key AS tag_key, country_code, substr(entry.key, 6) AS lang, replace(entry.value, chr(10), ' ') AS tag_value
FROM store_objects, unnest(map_entries(tags)) AS listed (entry)
WHERE object_type IN ('city', 'state') AND length(entry.value) >= 5 AND starts_with(entry.key, 'name:')
    -- The languages (ISO 639-1) whose name tags are checked.
    AND list_contains(string_split(
        'af sq ar hy az eu be bn bs bg ca zh hr cs da nl en et fi fr gl ka de el gu he hi hu is id ga it '
        || 'ja kn kk ko lv lt mk ms ml mt mr mn no fa pl pt ro ru sr sk sl es sw sv ta te th tr uk ur vi', ' '
    ), substr(entry.key, 6))
