-- uses: person_scores
SELECT * EXCLUDE (margin) FROM person_scores
