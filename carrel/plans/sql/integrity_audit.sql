WITH loan_checks AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (member_id IS NULL) AS loan_member_null,
        count(member_id) FILTER (member_id NOT IN (SELECT member_id FROM members))
            AS loan_member_unknown,
        count(*) FILTER (book_id IS NULL) AS loan_book_null,
        count(book_id) FILTER (book_id NOT IN (SELECT book_id FROM books)) AS loan_book_unknown,
        count(*) FILTER (start_date IS NULL) AS loan_start_null,
        count(*) FILTER (start_date > '2025-10-01') AS loan_start_future,
        count(*) FILTER (end_date < start_date) AS loan_end_before_start,
        count(*) FILTER (
            loan_id > (
                SELECT min(loan_id)
                FROM loans twin
                WHERE twin.member_id = l.member_id
                    AND twin.book_id = l.book_id
                    AND twin.start_date = l.start_date
            )
        ) AS loan_repeated
    FROM loans l
),
book_checks AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (author_id IS NULL) AS book_author_null,
        count(author_id) FILTER (author_id NOT IN (SELECT author_id FROM authors))
            AS book_author_unknown,
        count(*) FILTER (title IS NULL OR trim(title, ' ') = '') AS book_title_blank,
        count(*) FILTER (available IS NULL OR available NOT IN (0, 1)) AS book_flag_invalid
    FROM books
),
all_checks AS (
    SELECT * FROM loan_checks
    UNION ALL BY NAME
    SELECT * FROM book_checks
    UNION ALL BY NAME
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (name IS NULL OR trim(name, ' ') = '') AS member_name_blank
    FROM members
    UNION ALL BY NAME
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (name IS NULL OR trim(name, ' ') = '') AS author_name_blank
    FROM authors
)
SELECT check_name, rows_checked, rows_failed
FROM all_checks UNPIVOT (rows_failed FOR check_name IN (COLUMNS(* EXCLUDE (rows_checked))))
