SELECT a.book_id AS book_a, b.book_id AS book_b, count(DISTINCT member_id) AS members
FROM loans a JOIN loans b USING (member_id, start_date)
WHERE a.book_id < b.book_id
GROUP BY ALL
HAVING count(DISTINCT member_id) >= 3
