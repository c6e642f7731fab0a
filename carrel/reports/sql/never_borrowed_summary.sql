SELECT books, (20000 * books + total) // nullif(2 * total, 0) / 100 AS pct_never_borrowed
FROM (
    SELECT count(*) AS books, (SELECT count(*) FROM books) AS total
    FROM books ANTI JOIN loans USING (book_id)
)
