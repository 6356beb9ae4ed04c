-- Line count and the required columns whose every field is empty, per readable upload.
WITH req AS (
    SELECT * FROM (VALUES
        ('step', 'num', 0, 0),
        ('type', 'text', 1, 6),
        ('amount', 'num', 2, 1),
        ('nameOrig', 'text', 3, 7),
        ('oldbalanceOrg', 'num', 4, 2),
        ('newbalanceOrig', 'num', 5, 3),
        ('nameDest', 'text', 6, 8),
        ('oldbalanceDest', 'num', 7, 4),
        ('newbalanceDest', 'num', 8, 5),
        ('isFraud', 'flag', 9, 9),
        ('isFlaggedFraud', 'flag', 10, 10)
    ) AS r(c, kind, ord, bad_ord)
),
cells AS (
    SELECT upload_id, s.c AS c, s.v AS txt
    FROM (SELECT upload_id, unnest([
        {'c': 'step', 'v': step},
        {'c': 'type', 'v': type},
        {'c': 'amount', 'v': amount},
        {'c': 'nameOrig', 'v': nameOrig},
        {'c': 'oldbalanceOrg', 'v': oldbalanceOrg},
        {'c': 'newbalanceOrig', 'v': newbalanceOrig},
        {'c': 'nameDest', 'v': nameDest},
        {'c': 'oldbalanceDest', 'v': oldbalanceDest},
        {'c': 'newbalanceDest', 'v': newbalanceDest},
        {'c': 'isFraud', 'v': isFraud},
        {'c': 'isFlaggedFraud', 'v': isFlaggedFraud}
    ]) AS s FROM upload_lines)
),
classified AS (
    SELECT upload_id, c, txt,
           txt IS NOT NULL AND txt NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') AS nn,
           coalesce(regexp_full_match(txt, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*'), false) AS isnum
    FROM cells
),
stats AS (
    SELECT upload_id, c,
           count(*) FILTER (WHERE nn) AS nonnull,
           count(*) FILTER (WHERE nn AND isnum) AS numbers,
           count(*) FILTER (WHERE nn AND txt IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) AS bools,
           count(*) FILTER (WHERE nn AND NOT coalesce(isnum AND TRY_CAST(trim(txt) AS DOUBLE) IN (0, 1), false)) AS badflags
    FROM classified GROUP BY ALL
),
nlines AS (SELECT upload_id, count(*) AS n FROM upload_lines GROUP BY upload_id),
per_col AS (
    SELECT u.upload_id, u.header, r.c, r.kind, r.ord, r.bad_ord,
           coalesce(list_contains(u.header, r.c), false) AS present,
           coalesce(l.n, 0) AS n,
           coalesce(s.nonnull, 0) AS nonnull, coalesce(s.numbers, 0) AS numbers,
           coalesce(s.bools, 0) AS bools, coalesce(s.badflags, 0) AS badflags
    FROM uploads u CROSS JOIN req r
    LEFT JOIN nlines l ON l.upload_id = u.upload_id
    LEFT JOIN stats s ON s.upload_id = u.upload_id AND s.c = r.c
),
flags AS (
    SELECT *,
           present AND n > 0 AND nonnull = 0 AS is_empty,
           present AND CASE kind WHEN 'num' THEN nonnull > numbers
                                 WHEN 'text' THEN nonnull > 0 AND (numbers = nonnull OR bools = nonnull)
                                 ELSE badflags > 0 END AS is_bad
    FROM per_col
),
per_upload AS (
    SELECT upload_id, any_value(header) AS header, any_value(n) AS n,
           coalesce(list(c ORDER BY ord) FILTER (WHERE NOT present), []) AS missing,
           coalesce(list(c ORDER BY ord) FILTER (WHERE is_empty), []) AS empty,
           coalesce(list(c ORDER BY bad_ord) FILTER (WHERE is_bad), []) AS bad
    FROM flags GROUP BY upload_id
),
verdicts AS (
    SELECT upload_id, header, n,
           CASE WHEN header IS NULL THEN 'Failed to read CSV file: No columns to parse from file'
                WHEN len(missing) > 0 THEN 'Missing required columns: ' || array_to_string(missing, ', ')
                WHEN n = 0 THEN 'CSV file contains no rows.'
                WHEN len(empty) > 0 THEN 'Required columns contain only empty values: ' || array_to_string(empty, ', ')
                WHEN len(bad) > 0 THEN 'Columns contain values with unexpected types: ' || array_to_string(bad, ', ')
                ELSE 'CSV file is valid.' END AS message,
           CASE WHEN header IS NULL OR len(missing) > 0 OR n = 0 THEN 0 ELSE n END AS rows_count
    FROM per_upload
)
SELECT upload_id, CAST(n AS BIGINT) AS rows_count, empty FROM per_upload WHERE header IS NOT NULL
