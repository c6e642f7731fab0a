SELECT
    *,
    sign(available_books) * ((20000 * abs(available_books) + books) // nullif(2 * books, 0)) / 100
        AS pct_available
FROM (
    SELECT
        count(*) AS books,
        sum(available)::BIGINT AS available_books,
        count(DISTINCT author_id) AS authors
    FROM books
)
