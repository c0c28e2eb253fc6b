-- uses: complete_town_years
SELECT split, rose, count(*) AS row_count, CAST(sum(count(*)) OVER (PARTITION BY split) AS BIGINT) AS split_rows,
    row_count / split_rows AS share,
    IF(split = 'train' AND rose = 1, (split_rows - row_count) / row_count, 1) AS weight
FROM complete_town_years
GROUP BY split, rose
