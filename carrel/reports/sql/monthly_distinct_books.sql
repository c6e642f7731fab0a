SELECT 2025 AS year, month(start_date)::INT AS month, count(DISTINCT book_id) AS books_borrowed
FROM loans
WHERE year(start_date) = 2025
GROUP BY ALL
