SELECT *, (20000 * books_borrowed + catalog_size) // nullif(2 * catalog_size, 0) / 100
    AS pct_borrowed
FROM (
    SELECT
        2025 AS year,
        month(start_date)::INT AS month,
        count(DISTINCT book_id) AS books_borrowed,
        (SELECT count(*) FROM books) AS catalog_size
    FROM loans
    WHERE year(start_date) = 2025
    GROUP BY month
)
