SELECT 2025 AS year, month(start_date)::INT AS month, book_id, count(*) AS loans
FROM loans
WHERE year(start_date) = 2025
GROUP BY ALL
