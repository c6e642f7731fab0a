SELECT
    name AS member,
    member_id,
    last_loan,
    (DATE '2025-10-01' - last_loan)::INT AS days_inactive
FROM members
LEFT JOIN (SELECT member_id, max(start_date) AS last_loan FROM loans GROUP BY ALL) USING (member_id)
WHERE coalesce(days_inactive > 180, true)
ORDER BY days_inactive DESC NULLS LAST, member_id
