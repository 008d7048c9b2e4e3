SELECT object_type, count(internal_id) AS n_rows, coalesce(max(internal_id), 0) AS max_internal_id
FROM unnest(['country', 'state', 'city', 'street', 'building', 'natural_feature', 'postcode']) AS all_types (object_type)
LEFT JOIN store_objects USING (object_type)
GROUP BY object_type
