SELECT author_id, count(*) AS books FROM books GROUP BY ALL
