WITH {star_model},
shares AS (
    SELECT y AS year, n AS row_count, CAST(n AS DOUBLE) / (SELECT sum(n) FROM years) AS share FROM years
)
SELECT s.year, s.row_count, s.share, s.share >= 0.01 AS qualifies,
       coalesce(s.year BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds), false) AS in_calendar
FROM shares s
