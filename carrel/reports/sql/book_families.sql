WITH RECURSIVE links AS (
    SELECT a.book_id, b.book_id AS other
    FROM loans a JOIN loans b USING (member_id, start_date)
    WHERE a.book_id <> b.book_id
    GROUP BY ALL
    HAVING count(DISTINCT member_id) >= 3
),
reached(book_id, origin) AS (
    SELECT book_id, book_id FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (book_id) WHERE other > origin
)
SELECT book_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, links
FROM (SELECT book_id, min(origin) AS family_id FROM reached GROUP BY ALL)
JOIN (SELECT book_id, count(*) AS links FROM links GROUP BY ALL) USING (book_id)
