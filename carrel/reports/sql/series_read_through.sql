WITH RECURSIVE titled AS (
    SELECT book_id, author_id,
        trim(regexp_replace(lower(strip_accents(title)), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS title
    FROM books
), numbered AS (
    SELECT book_id, regexp_extract(title, '[0-9]+$')::INTEGER AS volume,
        min(book_id) OVER (PARTITION BY author_id, rtrim(title, '0123456789')) AS series_id
    FROM titled WHERE regexp_full_match(title, '.+, tome [0-9]{1,4}')
), volumes AS (
    SELECT series_id, volume, count(*) AS books,
        lag(volume) OVER (PARTITION BY series_id ORDER BY volume) AS previous
    FROM numbered GROUP BY series_id, volume
), reads AS (
    SELECT series_id, volume, previous, member_id, start_date
    FROM loans JOIN numbered USING (book_id) JOIN volumes USING (series_id, volume)
    WHERE member_id IS NOT NULL AND start_date IS NOT NULL
), progress AS (
    SELECT series_id, volume, member_id, start_date FROM reads WHERE previous IS NULL
    UNION
    SELECT series_id, reads.volume, member_id, reads.start_date
    FROM progress JOIN reads USING (series_id, member_id)
    WHERE reads.previous = progress.volume AND reads.start_date >= progress.start_date
)
SELECT series_id, volume, books,
    (SELECT count(DISTINCT member_id) FROM reads
        WHERE series_id = volumes.series_id AND volume = volumes.volume) AS readers,
    (SELECT count(DISTINCT member_id) FROM progress
        WHERE series_id = volumes.series_id AND volume = volumes.volume) AS reached
FROM volumes
