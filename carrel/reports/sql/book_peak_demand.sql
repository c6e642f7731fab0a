WITH evenings AS (
    SELECT book_id, day, count(*) AS peak_loans
    FROM (SELECT DATE '2025-01-01' + i::INT AS day FROM range(365) days(i))
    JOIN loans ON start_date <= day AND coalesce(end_date, DATE '2026-01-01') > day
    GROUP BY ALL
)
SELECT book_id, title, peak_loans, day AS peak_day
FROM evenings JOIN books USING (book_id)
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY peak_loans DESC, day) = 1
