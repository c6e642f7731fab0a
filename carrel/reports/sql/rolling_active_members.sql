SELECT
    day,
    count(DISTINCT member_id) AS active_members,
    (SELECT count(*) FROM members) - count(DISTINCT member_id) AS inactive_members
FROM (SELECT DATE '2025-01-01' + i::INT AS day FROM range(365) days(i))
LEFT JOIN (SELECT * FROM loans SEMI JOIN members USING (member_id))
    ON start_date BETWEEN day - 180 AND day
GROUP BY day
ORDER BY day
