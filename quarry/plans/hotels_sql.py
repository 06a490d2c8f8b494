"""Reference SQL (DuckDB dialect) for the hotel analyses, over tables registered as
``hotels`` and ``hotel_reviews``."""

HOTELS_BY_RATING = """
SELECT r.offering_id, avg(r.ratings_overall) AS avg_rating, h.hotel_class, h.locality, h.name, h.region_id
FROM hotel_reviews r JOIN hotels h ON r.offering_id = h.id
WHERE h.hotel_class IS NOT NULL
GROUP BY r.offering_id, h.hotel_class, h.locality, h.name, h.region_id
ORDER BY 2 DESC NULLS LAST, 1"""

HOTELS_UPSCALE_LOCALITIES = """
SELECT h.locality, count(*) AS cnt, avg(r.ratings_overall) AS avg_rating
FROM hotel_reviews r JOIN hotels h ON r.offering_id = h.id
WHERE h.hotel_class >= 4
GROUP BY 1 ORDER BY 2 DESC"""

HOTELS_HELPFUL_RATINGS = """
WITH k AS (
    SELECT h.locality, h.hotel_class, r.ratings_overall
    FROM hotel_reviews r JOIN hotels h ON r.offering_id = h.id
    WHERE h.hotel_class IS NOT NULL AND r.num_helpful_votes >= 2 AND r.author_num_helpful_votes > 10
),
c AS (SELECT locality, hotel_class, avg(ratings_overall) AS avg_rating FROM k GROUP BY 1, 2),
l AS (SELECT locality, avg(ratings_overall) AS loc_avg FROM k GROUP BY 1)
SELECT c.locality, c.hotel_class, c.avg_rating FROM c JOIN l USING (locality)
ORDER BY l.loc_avg DESC NULLS LAST, c.hotel_class DESC"""

REVIEWS_INGEST = """
SELECT DISTINCT r.* FROM hotel_reviews r
WHERE r.offering_id IN (SELECT id FROM hotels) AND r.ratings_overall BETWEEN 1 AND 5"""

REVIEWS_UPSERT = "SELECT DISTINCT * FROM hotel_reviews"

RATING_STREAM = """
SELECT offering_id, count(*) AS n_reviews, count(ratings_overall) AS n_rated, avg(ratings_overall) AS avg_rating
FROM (SELECT DISTINCT * FROM hotel_reviews) GROUP BY 1"""

REVIEW_COVERAGE = """
WITH r AS (SELECT offering_id, count(DISTINCT id) AS n FROM hotel_reviews GROUP BY 1)
SELECT coalesce(h.id, r.offering_id) AS hotel_id, h.id IS NOT NULL AS in_catalogue,
       coalesce(r.n, 0) AS n_reviews, h.hotel_class
FROM hotels h FULL OUTER JOIN r ON h.id = r.offering_id"""

DAILY_REVIEW_COUNTS = """
WITH d AS (SELECT CAST(date AS DATE) AS review_day, count(DISTINCT id) AS n FROM hotel_reviews GROUP BY 1),
s AS (
    SELECT CAST(unnest(range(min(review_day)::TIMESTAMP, max(review_day)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS review_day
    FROM d
)
SELECT s.review_day, coalesce(d.n, 0) AS n_reviews FROM s LEFT JOIN d USING (review_day)"""

DUPLICATE_COUNT = """
SELECT count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(*) - count(DISTINCT id) AS duplicate_rows
FROM hotel_reviews"""

EXPORT_BY_YEAR = """
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n_reviews
FROM (SELECT DISTINCT * FROM hotel_reviews) GROUP BY 1"""

SAMPLE = """
SELECT id, offering_id, ratings_overall
FROM (SELECT DISTINCT id, offering_id, ratings_overall FROM hotel_reviews)
ORDER BY md5('42' || CAST(id AS VARCHAR)), id LIMIT 1000"""

HEAD_TAIL = """
WITH d AS (SELECT DISTINCT id, date FROM hotel_reviews)
(SELECT 'head' AS "end", id, date FROM d ORDER BY date, id LIMIT 5)
UNION ALL
(SELECT 'tail' AS "end", id, date FROM d ORDER BY date DESC, id DESC LIMIT 5)"""

UPSCALE_LOCALITIES_NORMALIZED = """
SELECT lower(regexp_replace(h.locality, '^\\s+|\\s+$', '', 'g')) AS locality_key,
       count(DISTINCT h.locality) AS spellings, count(*) AS cnt, avg(r.ratings_overall) AS avg_rating
FROM hotel_reviews r JOIN hotels h ON r.offering_id = h.id
WHERE h.hotel_class >= 4
GROUP BY 1 ORDER BY 3 DESC, 1"""
