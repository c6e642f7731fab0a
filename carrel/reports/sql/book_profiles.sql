SELECT
    *,
    CASE
        WHEN loans = 0 THEN 'never'
        WHEN DATE '2025-10-01' - last_loan <= 180 THEN 'active'
        ELSE 'idle'
    END AS status
FROM (
    SELECT
        book_id,
        title,
        count(loan_id) AS loans,
        count(DISTINCT member_id) AS readers,
        count(DISTINCT date_trunc('month', start_date)) AS active_months,
        max(start_date) AS last_loan
    FROM books LEFT JOIN loans USING (book_id)
    GROUP BY ALL
)
