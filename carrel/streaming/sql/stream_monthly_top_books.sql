WITH ranked AS (
    SELECT
        month(start_date)::INT AS month,
        book_id,
        count(*) AS loans,
        row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, book_id NULLS FIRST) AS rank
    FROM loans
    WHERE year(start_date) = 2025
    GROUP BY month, book_id
)
SELECT month, rank::INT AS rank, book_id, title, loans
FROM ranked JOIN books USING (book_id)
WHERE rank <= 3
