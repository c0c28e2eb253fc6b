-- uses: town_indicators
SELECT year, town_id, birth_rate,
    lead(birth_rate) OVER (PARTITION BY town_id ORDER BY year) AS next_birth_rate,
    IF(next_birth_rate > birth_rate, 1, 0) AS will_rise
FROM town_indicators
QUALIFY county NOT IN ('金門縣', '連江縣')
