SELECT year, county, town, median(CAST(total_price AS DOUBLE)) AS house_median_price, count(total_price) AS sale_count
FROM (
    SELECT TRY_CAST(regexp_extract(transaction_day, '^[0-9]{3}') AS INTEGER) AS year, city AS county, total_price,
        CASE township
            WHEN '台東市' THEN '臺東市' WHEN '屏東巿' THEN '屏東市' WHEN 'fa72埔鄉' THEN '鹽埔鄉'
            WHEN '霧台鄉' THEN '霧臺鄉' WHEN '頭份巿' THEN '頭份市' WHEN '台西鄉' THEN '臺西鄉' ELSE township
        END AS town
    FROM real_price_immovables
    WHERE transaction_sign IN ('房地(土地+建物)', '房地(土地+建物)+車位')
)
WHERE year IS NOT NULL AND county IS NOT NULL AND town IS NOT NULL
GROUP BY ALL
