SELECT
    l.*,
    m.name AS member,
    title,
    b.author_id,
    a.name AS author,
    (end_date - start_date)::INT AS days
FROM loans l
LEFT JOIN members m ON m.member_id = l.member_id
LEFT JOIN books b ON b.book_id = l.book_id
LEFT JOIN authors a ON a.author_id = b.author_id
