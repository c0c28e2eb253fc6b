-- uses: page_facilities, postal_code
SELECT f.*, p.town FROM page_facilities f LEFT JOIN postal_code p ON p.zipcode = f.postal_code
