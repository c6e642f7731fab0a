SELECT
    any_value(title) AS title,
    any_value(name) AS author,
    count(loan_id) AS loans,
    count(DISTINCT month(start_date)) AS active_months
FROM books
JOIN authors USING (author_id)
LEFT JOIN (SELECT * FROM loans WHERE year(start_date) = 2025) USING (book_id)
GROUP BY book_id
ORDER BY loans DESC, book_id
LIMIT 10
