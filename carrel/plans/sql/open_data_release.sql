WITH dated AS (
    SELECT member_id, book_id, author_id,
        year(start_date)::INTEGER AS year, month(start_date)::INTEGER AS month
    FROM loans LEFT JOIN books USING (book_id)
), first AS (
    SELECT *, CASE WHEN book_id IS NOT NULL AND year IS NOT NULL
        AND count(DISTINCT member_id) OVER (PARTITION BY book_id, year, month) >= 5
        THEN 'book_month' END AS level
    FROM dated
), second AS (
    SELECT * REPLACE (coalesce(level, CASE WHEN book_id IS NOT NULL AND year IS NOT NULL
        AND count(DISTINCT member_id) OVER (PARTITION BY level, book_id, year) >= 5
        THEN 'book_year' END) AS level)
    FROM first
), third AS (
    SELECT * REPLACE (coalesce(level, CASE WHEN author_id IS NOT NULL AND year IS NOT NULL
        AND count(DISTINCT member_id) OVER (PARTITION BY level, author_id, year) >= 5
        THEN 'author_year' END) AS level)
    FROM second
), fourth AS (
    SELECT * REPLACE (coalesce(level, CASE WHEN year IS NOT NULL
        AND count(DISTINCT member_id) OVER (PARTITION BY level, year) >= 5
        THEN 'year' END) AS level)
    FROM third
)
SELECT level,
    CASE WHEN level IN ('book_month', 'book_year') THEN book_id END AS book_id,
    CASE WHEN level = 'author_year' THEN author_id END AS author_id,
    year,
    CASE WHEN level = 'book_month' THEN month END AS month,
    count(*) AS loans, count(DISTINCT member_id) AS members
FROM fourth WHERE level IS NOT NULL GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT 'withheld', NULL, NULL, NULL, NULL, count(*), count(DISTINCT member_id)
FROM fourth WHERE level IS NULL
