-- uses: page_fields
SELECT page_id, url,
    CASE WHEN html IS NULL THEN 'no_html' WHEN max_count = 0 THEN 'no_records' ELSE 'uneven' END AS reason,
    min_count, max_count
FROM directory_pages JOIN (
    SELECT page_id, CAST(min(len(elements)) AS INTEGER) AS min_count, CAST(max(len(elements)) AS INTEGER) AS max_count
    FROM page_fields GROUP BY page_id
) USING (page_id)
WHERE max_count = 0 OR min_count <> max_count
