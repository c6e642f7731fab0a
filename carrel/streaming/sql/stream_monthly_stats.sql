SELECT *, (200 * loans + active_members) // nullif(2 * active_members, 0) / 100 AS loans_per_member
FROM (
    SELECT
        year(start_date)::INT AS year,
        month(start_date)::INT AS month,
        count(*) AS loans,
        count(DISTINCT member_id) AS active_members,
        count(DISTINCT book_id) AS books_borrowed
    FROM loans
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
