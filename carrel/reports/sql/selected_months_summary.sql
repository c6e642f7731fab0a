SELECT
    month(start_date)::INT AS month,
    count(*) AS loans,
    count(DISTINCT member_id) AS members,
    count(DISTINCT book_id) AS books
FROM loans
WHERE start_date BETWEEN '2025-01-01' AND '2025-03-31'
GROUP BY ALL
ORDER BY month
