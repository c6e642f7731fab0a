SELECT book_id, available, (count(loan_id) = 0)::INT AS expected, count(loan_id) AS open_loans
FROM books LEFT JOIN (SELECT * FROM loans WHERE end_date IS NULL) USING (book_id)
GROUP BY book_id, available
HAVING available IS DISTINCT FROM expected
