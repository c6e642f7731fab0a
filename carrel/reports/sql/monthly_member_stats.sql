SELECT *, (200 * loans + active_members) // nullif(2 * active_members, 0) / 100 AS loans_per_member
FROM (
    SELECT
        2025 AS year,
        month(start_date)::INT AS month,
        monthname(start_date) AS month_name,
        count(*) AS loans,
        count(DISTINCT member_id) AS active_members
    FROM loans
    WHERE year(start_date) = 2025
    GROUP BY ALL
)
