WITH sound AS (
    SELECT start_date, end_date, count(*) AS n
    FROM loans
    WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
    GROUP BY ALL
)
SELECT
    day,
    coalesce(sum(n) FILTER (start_date = day), 0)::BIGINT AS started,
    coalesce(sum(n) FILTER (end_date = day), 0)::BIGINT AS returned,
    coalesce(sum(n) FILTER (end_date IS NULL OR end_date > day), 0)::BIGINT AS open_loans
FROM (SELECT DATE '2025-01-01' + i::INT AS day FROM range(365) days(i))
LEFT JOIN sound ON start_date <= day
GROUP BY day
ORDER BY day
