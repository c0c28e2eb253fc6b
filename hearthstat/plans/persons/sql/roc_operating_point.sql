-- uses: roc_curve
SELECT * FROM roc_curve ORDER BY abs(threshold - 0.5), threshold DESC LIMIT 1
