"""Reference SQL (DuckDB dialect) for the text-line jobs, over ``post_lines``,
``ngram_lines`` and ``bill_lines`` (one ``line`` column each).  The stemming jobs
have none: Porter's algorithm is not expressed in SQL."""

_NUM = "'[+-]?[0-9]+'"
_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

_POST_TAGS = f"""
f AS (SELECT string_split(line, chr(9)) AS f FROM post_lines),
k AS (
    SELECT f[1] AS post_date, string_split(f[2], ',') AS tags,
           TRY_CAST({_TRIM.format('f[len(f)]')} AS BIGINT) AS up
    FROM f WHERE len(f) >= 3 AND regexp_full_match({_TRIM.format('f[len(f)]')}, {_NUM})
),
t AS (SELECT post_date, unnest(tags) AS raw, up FROM k),
kept AS (
    SELECT post_date, replace({_TRIM.format('raw')}, '''', '') AS tag, up
    FROM t WHERE regexp_replace(raw, '\\s+$', '', 'g') <> ''
)"""

TAG_DAILY_AVERAGE = f"""
WITH {_POST_TAGS}
SELECT post_date, tag, CAST(printf('%.2f', avg(up)) AS DOUBLE) AS avg_upvotes FROM kept GROUP BY 1, 2"""

_GRAMS = f"""
f AS (SELECT string_split(line, chr(9)) AS f FROM ngram_lines),
r AS (
    SELECT f[1] AS gram, TRY_CAST(f[2] AS INTEGER) AS year, TRY_CAST(f[3] AS BIGINT) AS occ
    FROM f WHERE len(f) = 4 AND regexp_full_match(f[2], {_NUM}) AND regexp_full_match(f[3], {_NUM})
      AND regexp_full_match(f[4], {_NUM})
)"""

NGRAM_WORD_LENGTH = f"""
WITH {_GRAMS}
SELECT year, sum(length(gram) * occ)::DOUBLE / nullif(sum(occ), 0)::DOUBLE AS avg_length
FROM r GROUP BY 1 ORDER BY 1"""

TEXT_LINES_MALFORMED_REPORT = f"""
WITH b AS (SELECT line, string_split(line, chr(9)) AS f FROM bill_lines),
p AS (SELECT line, string_split(line, chr(9)) AS f FROM post_lines),
g AS (SELECT line, string_split(line, chr(9)) AS f FROM ngram_lines)
SELECT 'bill_lines' AS source, count(*) AS lines, count(*) FILTER (WHERE len(f) >= 5) AS good,
       count(*) - count(*) FILTER (WHERE len(f) >= 5) AS bad, count(DISTINCT line) AS distinct_lines FROM b
UNION ALL
SELECT 'post_lines', count(*),
       count(*) FILTER (WHERE len(f) >= 3 AND regexp_full_match({_TRIM.format('f[len(f)]')}, {_NUM})),
       count(*) - count(*) FILTER (WHERE len(f) >= 3 AND regexp_full_match({_TRIM.format('f[len(f)]')}, {_NUM})),
       count(DISTINCT line) FROM p
UNION ALL
SELECT 'ngram_lines', count(*),
       count(*) FILTER (WHERE len(f) = 4 AND regexp_full_match(f[2], {_NUM}) AND regexp_full_match(f[3], {_NUM})
                          AND regexp_full_match(f[4], {_NUM})),
       count(*) - count(*) FILTER (WHERE len(f) = 4 AND regexp_full_match(f[2], {_NUM})
                          AND regexp_full_match(f[3], {_NUM}) AND regexp_full_match(f[4], {_NUM})),
       count(DISTINCT line) FROM g"""
