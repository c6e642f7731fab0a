SELECT (20000 * lent + total) // nullif(2 * total, 0) / 100 AS pct_borrowed
FROM (
    SELECT count(*) FILTER (book_id IN (SELECT book_id FROM loans)) AS lent, count(*) AS total
    FROM books
)
