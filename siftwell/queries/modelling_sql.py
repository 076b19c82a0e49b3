"""DuckDB reference SQL for the deterministic modelling queries."""

from siftwell.queries.shared_sql import known

_NUMERIC_COLUMNS = ["pclass", "age", "sibsp", "parch", "fare"]

_FEATURE_STATS = f"""
numbers AS (
    SELECT row_id, survived, unnest({_NUMERIC_COLUMNS}) AS feature, unnest([{", ".join(map(known, _NUMERIC_COLUMNS))}]) AS v
    FROM passengers
),
scales AS (
    SELECT feature, fill_number, avg(filled) AS center, if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
    FROM (
        SELECT feature, median(v) OVER (PARTITION BY feature) AS fill_number, coalesce(v, fill_number) AS filled
        FROM numbers WHERE survived IN (0, 1)
    )
    WHERE fill_number IS NOT NULL GROUP BY feature, fill_number
),
texts AS (SELECT row_id, survived, unnest(['sex', 'embarked']) AS origin, unnest([sex, embarked]) AS v FROM passengers),
levels AS (
    SELECT origin, first(v ORDER BY copies DESC, v) AS fill_text, list(v ORDER BY v)[2:] AS flagged
    FROM (SELECT origin, v, count(*) AS copies FROM texts WHERE survived IN (0, 1) AND v IS NOT NULL GROUP BY ALL)
    GROUP BY origin
)"""

CLASS_BALANCE = """
WITH classes AS (
    SELECT survived, count(*) AS c, sum(count(*)) OVER () AS total, (total + 4) // 5 AS t
    FROM passengers WHERE survived IN (0, 1) GROUP BY survived
),
quotas AS (
    SELECT survived, c, t * c // total + (
        row_number() OVER (ORDER BY t * c % total DESC, survived) <= t - sum(t * c // total) OVER ()
    )::INT AS tested
    FROM classes
)
SELECT split, survived, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY split) AS share
FROM (SELECT unnest(['all', 'train', 'test']) AS split, survived, unnest([c, c - tested, tested]) AS n FROM quotas)
WHERE n > 0
"""

FOLDS = """
SELECT row_id, survived, ntile(5) OVER (PARTITION BY survived ORDER BY row_id) - 1 AS fold
FROM passengers WHERE survived IN (0, 1)
"""

PREPROCESSOR_PARAMS = f"""
WITH {_FEATURE_STATS},
listed AS (
    SELECT *, list_position({_NUMERIC_COLUMNS}, feature) AS place FROM scales
    UNION ALL BY NAME
    SELECT origin || '_' || unnest(flagged) AS feature, fill_text, if(origin = 'sex', 6, 7) AS place FROM levels
)
SELECT feature, row_number() OVER (ORDER BY place, feature) AS feature_pos, fill_number, center, scale, fill_text
FROM listed
"""

_Z_SCORES = ", ".join(
    f"max(z) FILTER (feature = '{name}') AS {name}_z" for name in _NUMERIC_COLUMNS
)

ENCODED_PASSENGERS = f"""
WITH {_FEATURE_STATS},
z_scores AS (
    SELECT row_id, {_Z_SCORES}
    FROM (SELECT *, (coalesce(v, fill_number) - center) / scale AS z FROM numbers LEFT JOIN scales USING (feature))
    GROUP BY row_id
),
flags AS (
    SELECT row_id, origin, coalesce([(x = coalesce(v, fill_text))::INT FOR x IN flagged], []) AS bits
    FROM texts LEFT JOIN levels USING (origin)
)
SELECT z_scores.*, s.bits AS sex_flags, e.bits AS embarked_flags
FROM z_scores JOIN flags s USING (row_id) JOIN flags e USING (row_id)
WHERE s.origin = 'sex' AND e.origin = 'embarked'
"""

CLASS_WEIGHTS = """
SELECT row_id, survived,
       count(*) OVER () / (count(DISTINCT survived) OVER () * count(*) OVER (PARTITION BY survived)) AS weight
FROM passengers WHERE survived IN (0, 1)
"""
