-- One row per complete town-year and feature; the birth rate is listed like a feature and kept as target.
-- uses: complete_town_years
SELECT * FROM (SELECT * EXCLUDE (county, town, lag_birth_rate, rose), birth_rate AS target FROM complete_town_years)
UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (split, year, town_id, target))))
