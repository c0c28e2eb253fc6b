-- uses: person_features
SELECT person_sn, feature, CAST(cell AS DOUBLE) AS feature_value
FROM person_features
UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (person_sn, have_child, addr_village_cd, county, town, village))))
