-- uses: workbook_figures
SELECT
    year, area AS county,
    CAST(max(figure) FILTER (measure = 'households') AS BIGINT) AS households,
    max(figure) FILTER (measure = 'persons_per_household') AS persons_per_household,
    max(figure) FILTER (measure = 'adults_per_household') AS adults_per_household,
    max(figure) FILTER (measure = 'persons_employed_per_household') AS persons_employed_per_household,
    max(figure) FILTER (measure = 'income_recipients_per_household') AS income_recipients_per_household,
    max(figure) FILTER (measure = 'total_receipts') AS total_receipts,
    max(figure) FILTER (measure = 'nonconsumption_expenditures') AS nonconsumption_expenditures,
    max(figure) FILTER (measure = 'disposable_income_mean') AS disposable_income_mean,
    max(figure) FILTER (measure = 'disposable_income_median') AS disposable_income_median,
    max(figure) FILTER (measure = 'consumption_expenditures') AS consumption_expenditures,
    max(figure) FILTER (measure = 'saving') AS saving,
    max(figure) FILTER (measure = 'current_receipts') AS current_receipts,
    CAST(max(figure) FILTER (measure = 'numbers_of_samples') AS BIGINT) AS numbers_of_samples,
    max(figure) FILTER (measure = 'disposable_income_sd') AS disposable_income_sd
FROM workbook_figures
WHERE workbook_id IS NULL AND report = 'budget'
GROUP BY year, area
