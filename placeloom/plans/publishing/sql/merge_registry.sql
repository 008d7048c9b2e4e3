SELECT internal_id, object_type, false AS added FROM store_objects
UNION ALL
SELECT internal_id, object_type, true FROM dump_objects ANTI JOIN store_objects USING (internal_id)
