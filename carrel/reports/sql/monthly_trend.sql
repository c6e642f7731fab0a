WITH counted AS (
    SELECT strftime(start_date, '%Y-%m') AS year_month, count(*) AS loans FROM loans GROUP BY ALL
),
compared AS (
    SELECT *, lag(loans) OVER (ORDER BY year_month NULLS FIRST) AS prev_loans FROM counted
)
SELECT
    *,
    sign(loans - prev_loans)
        * ((20000 * abs(loans - prev_loans) + prev_loans) // (2 * prev_loans)) / 100 AS pct_change
FROM compared
ORDER BY year_month NULLS FIRST
