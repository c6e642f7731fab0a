WITH dated AS (
    SELECT
        book_id,
        month(start_date)::INT AS month,
        count(*) OVER (PARTITION BY month(start_date)) AS total
    FROM loans
    WHERE year(start_date) = 2025
),
counted AS (
    SELECT month, total, author_id, name AS author, count(*) AS loans
    FROM dated JOIN books USING (book_id) JOIN authors USING (author_id)
    GROUP BY ALL
)
SELECT
    month,
    row_number() OVER (PARTITION BY month ORDER BY loans DESC, author_id)::INT AS rank,
    author_id,
    author,
    loans,
    (20000 * loans + total) // nullif(2 * total, 0) / 100 AS pct_of_month
FROM counted
QUALIFY rank <= 3
ORDER BY month, rank
