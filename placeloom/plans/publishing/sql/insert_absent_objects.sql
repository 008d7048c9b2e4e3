WITH offered AS (
    SELECT *,
        row_number() OVER (PARTITION BY object_type, osm_id ORDER BY country_code, internal_id) = 1
            AND NOT EXISTS (FROM store_objects AS held WHERE held.object_type = offer.object_type AND held.osm_id = offer.osm_id)
            AS inserted
    FROM dump_objects AS offer
    WHERE object_type IN ('country', 'state', 'city', 'natural_feature')
), holders AS (
    SELECT * FROM (SELECT * FROM store_objects UNION ALL SELECT * EXCLUDE (inserted) FROM offered WHERE inserted)
    QUALIFY row_number() OVER (PARTITION BY object_type, osm_id ORDER BY internal_id) = 1
)
SELECT offered.country_code, object_type, osm_id, inserted,
    holders.country_code AS holder_country_code, holders.internal_id AS holder_internal_id, holders.name AS holder_name
FROM offered JOIN holders USING (object_type, osm_id)
