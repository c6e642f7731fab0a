WITH reads AS (
    SELECT DISTINCT member_id, book_id
    FROM loans SEMI JOIN books USING (book_id)
    WHERE year(start_date) = 2025
),
pairs AS (
    SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared_readers
    FROM reads a JOIN reads b USING (member_id)
    WHERE a.book_id <> b.book_id
    GROUP BY ALL
)
SELECT book_id, (row_number() OVER partners)::INT AS rank, other_book_id, shared_readers
FROM pairs
WHERE shared_readers >= 3
WINDOW partners AS (PARTITION BY book_id ORDER BY shared_readers DESC, other_book_id)
QUALIFY rank <= 5
