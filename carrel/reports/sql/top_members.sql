SELECT any_value(name) AS member, count(*) AS loans
FROM loans JOIN members USING (member_id)
GROUP BY member_id
ORDER BY loans DESC, member_id
LIMIT 3
