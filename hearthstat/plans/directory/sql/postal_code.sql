SELECT
    entry ->> 'COUNTYNAME' AS county, entry ->> 'TOWNNAME' AS town,
    CASE WHEN json_type(entry, 'ZIPCODE') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(entry ->> 'ZIPCODE', '[0-9]+')
        THEN TRY_CAST(entry ->> 'ZIPCODE' AS BIGINT) END AS zipcode
FROM (SELECT unnest(json_extract(IF(json_valid(body), body, '[]'), '$[*]')) AS entry FROM postal_files)
WHERE json_type(entry) = 'OBJECT'
