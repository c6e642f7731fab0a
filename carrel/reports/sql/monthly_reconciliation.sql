WITH traced AS (
    SELECT month(start_date) AS month, loan_id, m.member_id, b.book_id, a.author_id
    FROM loans l
    LEFT JOIN members m ON m.member_id = l.member_id
    LEFT JOIN books b ON b.book_id = l.book_id
    LEFT JOIN authors a ON a.author_id = b.author_id
    WHERE year(start_date) = 2025
)
SELECT
    month::INT AS month,
    count(loan_id) AS loans,
    count(member_id) AS with_member,
    count(book_id) AS with_book,
    count(author_id) AS with_author,
    count(author_id) FILTER (member_id IS NOT NULL) AS complete
FROM range(1, 13) calendar(month) LEFT JOIN traced USING (month)
GROUP BY month
ORDER BY month
