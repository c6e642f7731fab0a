WITH split AS (
    SELECT
        line_id,
        line,
        [nullif(nullif(trim(f, ' '), ''), '\N') FOR f IN string_split(line, ',')] AS fields
    FROM loan_csv_lines
),
typed AS (
    SELECT
        *,
        [
            if(regexp_full_match(f, '[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN fields[1:3]
        ] AS ids,
        [
            if(
                regexp_full_match(f, '[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'),
                try_cast(f[:10] AS DATE),
                NULL
            )
            FOR f IN fields[4:5]
        ] AS dates
    FROM split
),
checked AS (
    SELECT
        *,
        CASE
            WHEN trim(line, ' ') = '' OR fields[1] = 'loan_id' THEN 'skipped'
            WHEN len(fields) <> 5 THEN 'bad_shape'
            WHEN ids[1] IS NULL OR list_count(ids) < list_count(fields[1:3]) THEN 'bad_id'
            WHEN list_count(dates) < list_count(fields[4:5]) THEN 'bad_date'
        END AS fault
    FROM typed
)
SELECT
    line_id,
    if(line_id = max(line_id) OVER (PARTITION BY ids[1]), 'loaded', 'superseded') AS status,
    ids[1] AS loan_id,
    ids[2] AS book_id,
    ids[3] AS member_id,
    dates[1] AS start_date,
    dates[2] AS end_date
FROM checked
WHERE fault IS NULL
UNION ALL BY NAME
SELECT line_id, fault AS status FROM checked WHERE fault IS NOT NULL
