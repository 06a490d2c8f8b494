"""Reference SQL (DuckDB dialect) for the match analyses, over ``match_players``
(every column text)."""


def _int(c: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {t}) END"


SCORE = f"(2 * {_int('kill')} + {_int('assist')} - 3 * {_int('death')})"

_SCORED = f"s AS (SELECT *, {SCORE} AS score FROM match_players)"

MATCH_SCORES = f"""
WITH {_SCORED},
c AS (SELECT summoner_id, count(*) AS match_num FROM match_players GROUP BY 1)
SELECT s.summoner_id, s.match_id, s.score, c.match_num
FROM s JOIN c USING (summoner_id) WHERE c.match_num >= 10
ORDER BY s.score DESC NULLS LAST, c.match_num DESC, s.summoner_id, s.match_id"""

MATCH_NORMALIZED_SCORES = f"""
WITH {_SCORED},
t AS (SELECT match_id, winner, abs(sum(score)) AS total FROM s GROUP BY 1, 2)
SELECT summoner_id,
       CAST(ceil(avg(CASE WHEN total <> 0 THEN score::DOUBLE / total END)) AS BIGINT) AS avg_normalized,
       count(*) AS match_num
FROM s JOIN t USING (match_id, winner)
GROUP BY 1 HAVING count(*) >= 10
ORDER BY 2 DESC NULLS LAST, 3 DESC"""

MATCH_LARGEST_ROLE_GAP = f"""
WITH {_SCORED},
p AS (
    SELECT DISTINCT a.match_id, a.predicted_role, a.summoner_id AS p1_id, b.summoner_id AS p2_id,
           CAST(abs(a.score - b.score) AS INTEGER) AS gap
    FROM s a JOIN s b
      ON a.match_id = b.match_id AND a.predicted_role = b.predicted_role
     AND a.winner <> b.winner AND a.summoner_id > b.summoner_id
),
m AS (SELECT match_id, max(gap) AS max_gap FROM p GROUP BY 1)
SELECT p.match_id, p.predicted_role, m.max_gap, p.p1_id, p.p2_id
FROM p JOIN m USING (match_id) WHERE p.gap = m.max_gap
ORDER BY m.max_gap DESC, p.predicted_role, p.match_id, p.p1_id, p.p2_id"""

MATCH_TEAM_TOTALS = f"""
WITH {_SCORED}
SELECT match_id, winner, count(*) AS n_rows, count(score) AS n_scored,
       CAST(sum(score) AS BIGINT) AS team_score, CAST(abs(sum(score)) AS BIGINT) AS abs_team_score
FROM s GROUP BY 1, 2"""

MATCH_PLAYERS_MASKED = f"""
SELECT summoner_id, match_id,
       CASE winner WHEN '1' THEN true WHEN '0' THEN false END AS win,
       {_int('kill')} AS kill, {_int('death')} AS death, {_int('assist')} AS assist,
       CASE WHEN predicted_role IN ('0', '1', '2', '3', '4') THEN CAST(predicted_role AS INTEGER) END AS predicted_role,
       {_int('gold_earned')} AS gold_earned, {_int('minions_killed')} AS minions_killed
FROM match_players"""

_VALID = " AND ".join(
    [f"{_int(c, t)} IS NOT NULL" for c, t in [
        ("summoner_id", "BIGINT"), ("match_id", "BIGINT"), ("kill", "INTEGER"), ("death", "INTEGER"),
        ("assist", "INTEGER"), ("duration", "INTEGER"), ("gold_earned", "INTEGER"), ("minions_killed", "INTEGER"),
        ("time_created", "BIGINT"),
    ]]
    + ["winner IN ('0', '1')", "predicted_role IN ('0', '1', '2', '3', '4')"]
)

MATCH_PLAYERS_INGEST = f"""
SELECT DISTINCT CAST(summoner_id AS BIGINT) AS summoner_id, CAST(match_id AS BIGINT) AS match_id,
       winner = '1' AS winner, CAST(kill AS INTEGER) AS kill, CAST(death AS INTEGER) AS death,
       CAST(assist AS INTEGER) AS assist, epoch_ms(CAST(time_created AS BIGINT)) AS time_created,
       CAST(duration AS INTEGER) AS duration, champion_name, CAST(predicted_role AS INTEGER) AS predicted_role,
       CAST(gold_earned AS INTEGER) AS gold_earned, CAST(minions_killed AS INTEGER) AS minions_killed
FROM match_players WHERE {_VALID}"""

MATCH_STATS_DESCRIBE = (
    "WITH v AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({_int(c, 'BIGINT')} AS DOUBLE) AS v FROM match_players"
        for c in ["kill", "death", "assist", "gold_earned", "minions_killed"]
    )
    + """)
SELECT column_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM v GROUP BY 1"""
)

PLAYER_STREAM_TOTALS = f"""
WITH d AS (SELECT * FROM match_players QUALIFY row_number() OVER (PARTITION BY summoner_id, match_id) = 1),
s AS (SELECT *, {SCORE} AS score FROM d)
SELECT summoner_id, count(*) AS matches, count(*) FILTER (WHERE winner = '1') AS wins,
       count(score) AS scored, CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score
FROM s GROUP BY 1"""

INCOMPLETE_SIDES = """
WITH d AS (SELECT match_id, winner, summoner_id, min(predicted_role) AS predicted_role FROM match_players GROUP BY 1, 2, 3)
SELECT match_id, winner, count(*) AS n_players, count(DISTINCT predicted_role) AS n_roles,
       count(*) - count(DISTINCT predicted_role) AS doubled_roles
FROM d GROUP BY 1, 2 HAVING count(*) <> 5"""
