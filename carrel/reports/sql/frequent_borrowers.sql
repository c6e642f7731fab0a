SELECT member_id, count(*) AS loans FROM loans GROUP BY ALL HAVING count(*) >= 3
