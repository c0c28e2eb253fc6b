-- uses: person_scores
SELECT actual, cells.predicted, count(person_sn) AS persons,
    round_even(1000 * persons / nullif(sum(persons) OVER (), 0), 0) / 10 AS percent_of_all
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (actual, predicted)
LEFT JOIN person_scores s ON s.have_child = actual AND s.predicted = cells.predicted
GROUP BY actual, cells.predicted
