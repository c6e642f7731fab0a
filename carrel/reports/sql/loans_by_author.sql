SELECT any_value(name) AS author, count(loan_id) AS loans
FROM books JOIN authors USING (author_id) LEFT JOIN loans USING (book_id)
GROUP BY author_id
ORDER BY loans DESC, author_id
