"""Reference SQL (DuckDB dialect) for the crowd-label analyses, over ``crowd_votes``."""

_TALLIES = """
t AS (
    SELECT item_text,
           count(*) FILTER (WHERE answer_supports) AS s,
           count(*) FILTER (WHERE answer_opposes) AS o,
           count(*) FILTER (WHERE answer_neutral) AS n,
           bool_or(coalesce(answer_targeted_yes, false)) AS f
    FROM crowd_votes GROUP BY 1
)"""

VOTES_AGREEMENT = f"WITH {_TALLIES} " + " UNION ALL ".join(
    f"SELECT '{label}' AS label, avg(({v} >= 1)::INT)::DOUBLE AS share_1, avg(({v} >= 2)::INT)::DOUBLE AS share_2, "
    f"avg(({v} = 3)::INT)::DOUBLE AS share_3 FROM t"
    for label, v in (("supports", "s"), ("opposes", "o"), ("neutral", "n"))
)

VOTES_MONTHLY_MAJORITY = f"""
WITH {_TALLIES},
pm AS (SELECT DISTINCT item_text, substr(created_time, 1, 7) AS month FROM crowd_votes)
SELECT month, avg((s >= 2)::INT)::DOUBLE AS share_supports, avg((o >= 2)::INT)::DOUBLE AS share_opposes,
       avg((n >= 2)::INT)::DOUBLE AS share_neutral,
       avg((NOT (s >= 2 OR o >= 2 OR n >= 2))::INT)::DOUBLE AS share_none
FROM pm JOIN t USING (item_text) GROUP BY 1"""

VOTES_FLAG_SHARE = f"WITH {_TALLIES} " + " UNION ALL ".join(
    f"SELECT '{label}' AS label, count(*) FILTER (WHERE {v} >= 2) AS n_majority, "
    f"(count(*) FILTER (WHERE {v} >= 2 AND f))::DOUBLE / nullif(count(*) FILTER (WHERE {v} >= 2), 0) AS share_flagged FROM t"
    for label, v in (("supports", "s"), ("opposes", "o"), ("neutral", "n"))
)

CROWD_VOTES_INGEST = r"""
WITH d AS (SELECT * FROM crowd_votes QUALIFY row_number() OVER (PARTITION BY assignment_id) = 1),
p AS (
    SELECT *, CASE WHEN regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00')
                   THEN TRY_CAST(substr(created_time, 1, 19) AS TIMESTAMP) END AS created_at
    FROM d
)
SELECT assignment_id, item_id, worker_id, item_text, created_at,
       CASE WHEN created_at IS NOT NULL THEN substr(created_time, 1, 7) END AS month,
       answer_supports, answer_opposes, answer_neutral, answer_targeted_yes, answer_targeted_no, answer_targeted_na
FROM p"""
