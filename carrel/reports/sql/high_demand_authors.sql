WITH demand AS (
    SELECT author_id, name AS author, count(loan_id) AS loans, count(DISTINCT book_id) AS books
    FROM books JOIN authors USING (author_id) LEFT JOIN loans USING (book_id)
    GROUP BY ALL
)
SELECT author, loans, books, (200 * loans + books) // nullif(2 * books, 0) / 100 AS loans_per_book
FROM demand
WHERE loans > 2 * books
ORDER BY loans_per_book DESC, author_id
