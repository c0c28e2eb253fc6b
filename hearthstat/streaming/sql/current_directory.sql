-- uses: page_facilities
SELECT url, position, page_id, name, county, types, address, quota, postal_code
FROM page_facilities JOIN directory_pages USING (page_id)
QUALIFY rank() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
