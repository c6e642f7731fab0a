SELECT any_value(name) AS author, count(*) AS books
FROM books JOIN authors USING (author_id)
GROUP BY author_id
ORDER BY books DESC, author_id
