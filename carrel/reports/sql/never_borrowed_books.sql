SELECT book_id, title, name AS author, available
FROM books JOIN authors USING (author_id) ANTI JOIN loans USING (book_id)
ORDER BY title NULLS FIRST, book_id
