SELECT name AS member, (SELECT count(*) FROM loans l WHERE l.member_id = m.member_id) AS loans
FROM members m
ORDER BY loans DESC, member_id
