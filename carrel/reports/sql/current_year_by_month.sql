SELECT
    2025 AS year,
    month(start_date)::INT AS month,
    monthname(start_date) AS month_name,
    count(*) AS loans
FROM loans
WHERE year(start_date) = 2025
GROUP BY ALL
ORDER BY month
