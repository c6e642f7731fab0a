WITH dated AS (
    SELECT member_id, start_date, min(start_date) OVER (PARTITION BY member_id) AS first_loan
    FROM loans
    WHERE member_id IS NOT NULL AND start_date IS NOT NULL
),
sizes AS (
    SELECT strftime(first_loan, '%Y-%m') AS cohort, count(DISTINCT member_id) AS cohort_size
    FROM dated
    GROUP BY ALL
),
activity AS (
    SELECT
        strftime(first_loan, '%Y-%m') AS cohort,
        date_diff('month', first_loan, start_date)::INT AS months_since,
        count(DISTINCT member_id) AS active_members
    FROM dated
    GROUP BY ALL
)
SELECT
    cohort,
    months_since,
    cohort_size,
    active_members,
    (20000 * active_members + cohort_size) // nullif(2 * cohort_size, 0) / 100 AS pct_retained
FROM activity JOIN sizes USING (cohort)
