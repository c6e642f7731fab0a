WITH leaders AS (
    SELECT month(start_date)::INT AS month, book_id, count(*) AS n
    FROM loans
    WHERE year(start_date) = 2025
    GROUP BY month, book_id
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY n DESC, book_id NULLS FIRST) <= 3
)
SELECT
    2025 AS year,
    month,
    string_agg(title || ' (' || n || ')', ', ' ORDER BY n DESC, book_id) AS top_books
FROM leaders JOIN books USING (book_id)
GROUP BY month
