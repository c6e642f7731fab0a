WITH totals AS (
    SELECT
        author_id,
        name AS author,
        count(DISTINCT book_id) AS books,
        count(DISTINCT book_id) FILTER (loan_id IS NOT NULL) AS books_borrowed,
        count(loan_id) AS loans,
        count(DISTINCT member_id) AS readers
    FROM authors LEFT JOIN books USING (author_id) LEFT JOIN loans USING (book_id)
    GROUP BY ALL
),
titles AS (
    SELECT author_id, list(title || ' (' || n || ')' ORDER BY n DESC, book_id)[:3] AS labels
    FROM (
        SELECT author_id, book_id, title, count(*) AS n
        FROM books JOIN loans USING (book_id)
        WHERE title IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY author_id
)
SELECT
    totals.*,
    (200 * loans + books) // nullif(2 * books, 0) / 100 AS loans_per_book,
    array_to_string(labels, ', ') AS top_books
FROM totals LEFT JOIN titles USING (author_id)
