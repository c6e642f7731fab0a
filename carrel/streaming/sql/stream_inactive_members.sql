SELECT
    member_id,
    count(loan_id) AS loans,
    max(start_date) AS last_loan,
    (DATE '2025-10-01' - last_loan)::INT AS days_inactive
FROM members LEFT JOIN loans USING (member_id)
GROUP BY member_id
HAVING coalesce(days_inactive > 180, true)
