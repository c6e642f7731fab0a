SELECT start_date AS day, name AS member, count(DISTINCT member_id) AS members, count(*) AS loans
FROM loans JOIN members USING (member_id)
WHERE start_date BETWEEN '2025-01-01' AND '2025-01-31'
GROUP BY ALL
