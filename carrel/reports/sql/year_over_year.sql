WITH counted AS (
    SELECT
        month::INT AS month,
        count(*) FILTER (year(start_date) = 2025) AS loans,
        count(*) FILTER (year(start_date) = 2024) AS before
    FROM range(1, 13) calendar(month) LEFT JOIN loans ON month(start_date) = month
    GROUP BY month
)
SELECT
    month,
    monthname(make_date(2025, month, 1)) AS month_name,
    loans,
    before AS prev_year_loans,
    sign(loans - before) * ((20000 * abs(loans - before) + before) // nullif(2 * before, 0)) / 100
        AS pct_change
FROM counted
ORDER BY month
