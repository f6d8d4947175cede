WITH RECURSIVE counted AS (
    SELECT upper(regexp_replace(device[1].manufacturer_d_name, '[^A-Za-z0-9]', '', 'g')) AS spelling, count(*) AS n_rows
    FROM raw_reports
    WHERE spelling != ''
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.spelling AS here, b.spelling AS there
    FROM counted a
    JOIN counted b ON least(length(a.spelling), length(b.spelling)) >= 6
        AND abs(length(a.spelling) - length(b.spelling)) <= 1 AND levenshtein(a.spelling, b.spelling) = 1
), reached(spelling, member) AS (
    SELECT spelling, spelling FROM counted
    UNION SELECT spelling, there FROM reached JOIN links ON member = here
)
SELECT own.spelling, own.n_rows, first(member ORDER BY other.n_rows DESC, member) AS cluster_name,
    count(*) AS cluster_size
FROM reached
JOIN counted own USING (spelling)
JOIN counted other ON other.spelling = member
GROUP BY ALL
