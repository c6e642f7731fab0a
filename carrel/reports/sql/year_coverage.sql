SELECT min(start_date) AS first_date, max(start_date) AS last_date, count(*) AS loans
FROM loans
WHERE year(start_date) = 2025
