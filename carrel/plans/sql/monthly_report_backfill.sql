WITH dated AS (
    SELECT *, year(start_date)::INT AS year, month(start_date)::INT AS month
    FROM loans
    WHERE start_date IS NOT NULL
),
calendar AS (
    SELECT year, unnest(range(1, 13))::INT AS month FROM (SELECT DISTINCT year FROM dated)
),
leaders AS (
    SELECT year, month, book_id, count(*) AS n
    FROM dated
    GROUP BY year, month, book_id
    QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY n DESC, book_id NULLS FIRST) <= 3
),
titles AS (
    SELECT
        year,
        month,
        string_agg(title || ' (' || n || ')', ', ' ORDER BY n DESC, book_id) AS labels
    FROM leaders JOIN books USING (book_id)
    GROUP BY year, month
),
figures AS (
    SELECT
        year,
        month,
        count(loan_id) AS loans,
        count(DISTINCT member_id) AS members,
        count(DISTINCT book_id) AS lent,
        (SELECT count(*) FROM books) AS catalog_size
    FROM calendar LEFT JOIN dated USING (year, month)
    GROUP BY year, month
)
SELECT
    year,
    month,
    monthname(make_date(year, month, 1)) AS month_name,
    loans,
    members AS active_members,
    coalesce((200 * loans + members) // nullif(2 * members, 0) / 100, 0) AS loans_per_member,
    coalesce((20000 * lent + catalog_size) // nullif(2 * catalog_size, 0) / 100, 0) AS pct_borrowed,
    lent AS books_borrowed,
    catalog_size,
    coalesce(labels, 'Aucun emprunt ce mois') AS top_books
FROM figures LEFT JOIN titles USING (year, month)
