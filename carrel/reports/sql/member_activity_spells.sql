WITH gaps AS (
    SELECT *, start_date - lag(start_date) OVER history AS gap
    FROM loans
    WHERE member_id IS NOT NULL AND start_date IS NOT NULL
    WINDOW history AS (PARTITION BY member_id ORDER BY start_date, loan_id)
),
numbered AS (
    SELECT *, sum(if(gap <= 180, 0, 1)) OVER history AS spell
    FROM gaps
    WINDOW history AS (PARTITION BY member_id ORDER BY start_date, loan_id)
),
spells AS (
    SELECT
        member_id,
        spell::INT AS spell,
        min(start_date) AS first_loan,
        max(start_date) AS last_loan,
        count(*) AS loans
    FROM numbered
    GROUP BY ALL
)
SELECT *, (first_loan - lag(last_loan) OVER history)::INT AS idle_days_before
FROM spells
WINDOW history AS (PARTITION BY member_id ORDER BY spell)
