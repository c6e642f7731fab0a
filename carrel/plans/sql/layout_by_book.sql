SELECT
    book_id,
    count(loan_id) AS loans,
    count(loan_id) FILTER (end_date IS NULL) AS open_loans,
    max(start_date) AS last_date
FROM books LEFT JOIN loans USING (book_id)
GROUP BY ALL
