"""Reference SQL (DuckDB dialect) for the book-review analyses, over ``book_reviews``,
and for the event property extraction, over ``events``."""

_RATIO_OK = "regexp_full_match(review_helpfulness, '[+-]?[0-9]+/[+-]?[0-9]+')"
_NUM = f"CASE WHEN {_RATIO_OK} THEN TRY_CAST(split_part(review_helpfulness, '/', 1) AS BIGINT) END"
_DEN = f"CASE WHEN {_RATIO_OK} THEN TRY_CAST(split_part(review_helpfulness, '/', 2) AS BIGINT) END"


def _pieces(c: str) -> str:
    return (
        f"list_filter(list_transform(string_split({c}, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), "
        "lambda x: x <> '')"
    )


REVIEWS_BY_AUTHOR_CATEGORY = f"""
WITH r AS (
    SELECT *, authors IS NOT NULL AND authors <> '' AS a_ok, categories IS NOT NULL AND categories <> '' AS c_ok
    FROM book_reviews
    WHERE review_summary IS NULL OR coalesce({_DEN} <> 0 AND {_NUM}::DOUBLE / {_DEN}::DOUBLE >= 0.25, false)
),
l AS (
    SELECT review_score, user_id,
           CASE WHEN a_ok AND (c_ok OR categories IS NULL) THEN {_pieces('authors')} ELSE ['Unknown'] END AS al,
           CASE WHEN c_ok AND (a_ok OR authors IS NULL) THEN {_pieces('categories')} ELSE ['Unknown'] END AS cl
    FROM r
),
a AS (SELECT review_score, user_id, unnest(al) AS author, cl FROM l),
p AS (SELECT review_score, user_id, author, unnest(cl) AS category FROM a)
SELECT author, category, CAST(printf('%.2f', avg(review_score)) AS DOUBLE) AS avg_score, count(*) AS total,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id <> '') AS active,
       count(*) - count(*) FILTER (WHERE user_id IS NOT NULL AND user_id <> '') AS inactive
FROM p GROUP BY 1, 2 ORDER BY 1, 4 DESC, 2"""

BOOK_REVIEWS_INGEST = f"""
SELECT DISTINCT book_id, title, price, user_id, profile_name, {_NUM} AS helpful_votes, {_DEN} AS total_votes,
       review_score, epoch_ms(review_time * 1000) AS review_at, review_summary, review_text, authors, categories,
       user_id IS NOT NULL AND user_id <> '' AS is_active
FROM book_reviews"""

EVENT_PROPS_FIELD = """
SELECT event_id, CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS value FROM events"""
