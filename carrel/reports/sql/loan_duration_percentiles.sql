WITH lengths AS (
    SELECT
        strftime(start_date, '%Y-%m') AS year_month,
        count(*) AS loans,
        sum(end_date - start_date) AS days,
        list_sort(list((end_date - start_date)::INT)) AS sorted
    FROM loans
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL
    GROUP BY year_month
)
SELECT
    year_month,
    loans,
    sign(days) * ((200 * abs(days) + loans) // nullif(2 * loans, 0)) / 100 AS avg_days,
    sorted[(50 * loans + 99) // 100] AS p50_days,
    sorted[(90 * loans + 99) // 100] AS p90_days,
    sorted[(99 * loans + 99) // 100] AS p99_days
FROM lengths
