WITH dated AS (
    SELECT *, month(start_date) AS month FROM loans WHERE year(start_date) = 2025
),
leaders AS (
    SELECT month, book_id, count(*) AS n
    FROM dated
    GROUP BY month, book_id
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY n DESC, book_id NULLS FIRST) <= 3
),
titles AS (
    SELECT month, string_agg(title || ' (' || n || ')', ', ' ORDER BY n DESC, book_id) AS labels
    FROM leaders JOIN books USING (book_id)
    GROUP BY month
),
figures AS (
    SELECT
        month::INT AS month,
        count(loan_id) AS loans,
        count(DISTINCT member_id) AS members,
        count(DISTINCT book_id) AS lent,
        (SELECT count(*) FROM books) AS catalog_size
    FROM range(1, 13) calendar(month) LEFT JOIN dated USING (month)
    GROUP BY month
)
SELECT
    2025 AS year,
    month,
    monthname(make_date(2025, month, 1)) AS month_name,
    loans,
    members AS active_members,
    coalesce((200 * loans + members) // nullif(2 * members, 0) / 100, 0) AS loans_per_member,
    coalesce((20000 * lent + catalog_size) // nullif(2 * catalog_size, 0) / 100, 0) AS pct_borrowed,
    lent AS books_borrowed,
    catalog_size,
    coalesce(labels, 'Aucun emprunt ce mois') AS top_books
FROM figures LEFT JOIN titles USING (month)
ORDER BY month
