-- For each page and field, the markup of the field's elements in document order.
SELECT page_id, marker,
    regexp_extract_all(
        visible, '(?s)<(?:span|a)\s(?:[^>]*\s)?id=["''][^"'']*GridView1_' || marker || '_[^>]*>(.*?)</(?:span|a)>', 1
    ) AS elements
FROM (
    SELECT page_id, regexp_replace(coalesce(html, ''), '(?s)<!--.*?-->|<script.*?</script>', '', 'g') AS visible,
        unnest([
            'lblSchName', 'lblCity', 'lblPub', 'hlAddr', 'lblTel',
            'hlUrl', 'lblGenStd', 'lblCoopCom', 'lblStdPub', 'lblChildSvc'
        ]) AS marker
    FROM directory_pages
)
