WITH counted AS (
    SELECT author_id, strftime(start_date, '%Y-%m') AS year_month, count(*) AS loans
    FROM loans JOIN books USING (book_id)
    WHERE author_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(year_month) OVER history AS prev_month, lag(loans) OVER history AS prev_loans
    FROM counted
    WINDOW history AS (PARTITION BY author_id ORDER BY year_month)
)
SELECT
    *,
    sign(loans - prev_loans)
        * ((20000 * abs(loans - prev_loans) + prev_loans) // (2 * prev_loans)) / 100 AS pct_change
FROM compared
