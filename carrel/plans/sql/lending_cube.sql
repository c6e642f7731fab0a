WITH facts AS (
    SELECT
        *,
        year(start_date)::INT AS year,
        month(start_date)::INT AS month,
        dayofweek(start_date)::INT + 1 AS weekday,
        end_date - start_date AS length
    FROM loans LEFT JOIN books USING (book_id)
),
cells AS (
    SELECT
        concat_ws(
            '+',
            if(grouping(year) = 0, 'year', NULL),
            if(grouping(month) = 0, 'month', NULL),
            if(grouping(weekday) = 0, 'weekday', NULL),
            if(grouping(author_id) = 0, 'author_id', NULL)
        ) AS level,
        year,
        month,
        weekday,
        author_id,
        count(*) AS loans,
        count(DISTINCT member_id) AS members,
        count(DISTINCT book_id) AS books,
        sum(length) AS days,
        count(length) AS finished
    FROM facts
    GROUP BY ROLLUP (year, month), CUBE (weekday, author_id)
)
SELECT
    * EXCLUDE (days, finished) REPLACE (if(level = '', 'total', level) AS level),
    sign(days) * ((200 * abs(days) + finished) // nullif(2 * finished, 0)) / 100 AS avg_days
FROM cells
