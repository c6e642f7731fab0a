SELECT
    year(start_date)::INT AS year,
    count(*) AS loans,
    count(*) FILTER (end_date IS NULL) AS open_loans,
    min(start_date) AS first_date,
    max(start_date) AS last_date
FROM loans
GROUP BY ALL
