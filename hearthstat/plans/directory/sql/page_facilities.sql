-- The facilities of the usable pages. Of the named entities, only the common ones are decoded here.
-- uses: page_fields, directory_page_violations
WITH pieces AS (
    SELECT page_id, marker, CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS position,
        regexp_extract_all(regexp_replace(unnest(elements), '<[^>]*>', '', 'g'), '&#?\w+;|[^&]+|&') AS pieces
    FROM page_fields ANTI JOIN directory_page_violations USING (page_id)
),
texts AS (
    SELECT page_id, position, marker, nullif(array_to_string([
        CASE
            WHEN piece LIKE '&#x%' THEN chr(CAST('0x' || piece[4:-2] AS INTEGER))
            WHEN piece LIKE '&#%' THEN chr(CAST(piece[3:-2] AS INTEGER))
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160)}[piece], piece)
        END FOR piece IN pieces
    ], ''), '') AS text
    FROM pieces
),
facilities AS (
    SELECT
        page_id, position,
        max(text) FILTER (marker = 'lblSchName') AS name,
        max(text) FILTER (marker = 'lblCity') AS county,
        max(text) FILTER (marker = 'lblPub') AS types,
        max(text) FILTER (marker = 'hlAddr') AS address,
        max(text) FILTER (marker = 'lblTel') AS tel,
        max(text) FILTER (marker = 'hlUrl') AS web_url,
        max(text) FILTER (marker = 'lblGenStd') AS quota,
        max(text) FILTER (marker = 'lblCoopCom') AS free_5,
        max(text) FILTER (marker = 'lblStdPub') AS quasi_public,
        max(text) FILTER (marker = 'lblChildSvc') AS after_school
    FROM texts GROUP BY page_id, position
)
SELECT * REPLACE (CASE WHEN regexp_full_match(quota, '[0-9]+') THEN CAST(quota AS BIGINT) END AS quota),
    TRY_CAST(regexp_extract(address, '\[([0-9]+)\]', 1) AS BIGINT) AS postal_code
FROM facilities
