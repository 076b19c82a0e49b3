"""DuckDB reference SQL for the profiling queries."""

from siftwell.queries.shared_sql import known

_NUMERIC_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare"]

_RAW = f"raw AS (SELECT * REPLACE ({known('age')} AS age, {known('fare')} AS fare) FROM passengers)"

_CELLS = f"""{_RAW},
cells AS (
    FROM (SELECT row_id AS id, COLUMNS(*)::VARCHAR FROM raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
),
info AS (
    SELECT column_name, column_pos, data_type, count(cell) AS non_missing, count(*) AS total_rows
    FROM cells JOIN (
        SELECT column_name, row_number() OVER () AS column_pos,
               replace(lower(column_type), 'varchar', 'string') AS data_type
        FROM (DESCRIBE passengers)
    ) USING (column_name)
    GROUP BY ALL
)"""

_CLEAN = f"""{_RAW},
clean AS (
    SELECT * EXCLUDE (deck) REPLACE (coalesce(age, median(age) OVER ()) AS age) FROM raw WHERE embarked IS NOT NULL
),
numbers AS (
    SELECT row_id, survived, unnest({_NUMERIC_COLUMNS}) AS column_name, unnest([{", ".join(_NUMERIC_COLUMNS)}]) AS v FROM clean
),
measures AS (FROM numbers WHERE column_name IN ('age', 'fare'))"""

_BINNED = f"""{_CLEAN},
spans AS (
    SELECT column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM numbers WHERE v IS NOT NULL GROUP BY column_name
),
binned AS (
    SELECT *, least(floor((v - lo) * 30 / (hi - lo)), 29)::BIGINT AS bin_no
    FROM numbers JOIN spans USING (column_name) WHERE v IS NOT NULL
)"""

FIRST_ROWS = f"WITH {_RAW} SELECT row_number() OVER (ORDER BY row_id) AS row_pos, * FROM raw QUALIFY row_pos <= 5"

TABLE_INFO = f"WITH {_CELLS} SELECT *, count(*) OVER () AS total_columns FROM info"

SUMMARY_STATISTICS = f"""
WITH {_CELLS},
counted AS (SELECT column_name, cell, count(cell) AS copies FROM cells GROUP BY ALL)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT column_name, try_cast(cell AS DOUBLE) AS v FROM cells WHERE column_name IN {_NUMERIC_COLUMNS})
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, sum(copies)::BIGINT AS n, nullif(count(cell), 0) AS n_unique,
       first(cell ORDER BY copies DESC, cell) AS top_value, nullif(max(copies), 0) AS top_freq
FROM counted WHERE column_name NOT IN {_NUMERIC_COLUMNS} AND column_name <> 'row_id'
GROUP BY column_name
"""

MISSING_REPORT = f"""
WITH {_CELLS},
gaps AS (
    SELECT *, total_rows - non_missing AS missing_count,
           round_even(missing_count / total_rows * 100 * 100, 0) / 100 AS missing_pct
    FROM info WHERE non_missing < total_rows
)
SELECT column_name, row_number() OVER (ORDER BY missing_pct DESC, column_pos) AS rnk, missing_count, missing_pct,
       (sum(missing_count) OVER ())::BIGINT AS total_missing
FROM gaps
"""

POLICY_DECISIONS = f"""
WITH {_CELLS},
decided AS (
    SELECT column_name, total_rows - non_missing AS missing_count,
           CASE WHEN missing_count = 0 THEN 'keep' WHEN missing_count * 20 < total_rows THEN 'drop_rows'
                WHEN missing_count * 10 <= total_rows * 3 THEN 'impute' ELSE 'drop_column' END AS decision
    FROM info WHERE column_name <> 'row_id'
),
kept AS (
    FROM cells JOIN decided USING (column_name)
    QUALIFY NOT bool_or(decision = 'drop_rows' AND cell IS NULL) OVER (PARTITION BY id)
),
fills AS (
    SELECT column_name, if(column_name IN {_NUMERIC_COLUMNS}, median(try_cast(cell AS DOUBLE)), NULL) AS fill_number,
           if(column_name IN {_NUMERIC_COLUMNS}, NULL, first(cell ORDER BY copies DESC, cell)) AS fill_text,
           if(count(cell) > 0, count(*) - count(cell), 0) AS filled
    FROM (SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS copies FROM kept WHERE decision = 'impute')
    GROUP BY column_name
)
SELECT column_name, missing_count, decision, (SELECT count(DISTINCT id) FROM kept) AS rows_kept,
       fill_number, fill_text, coalesce(filled, 0) AS cells_filled
FROM decided LEFT JOIN fills USING (column_name)
"""

CLEAN_PASSENGERS = f"WITH {_CLEAN} SELECT * FROM clean"

MEDIAN_IMPUTED = f"""
WITH {_RAW}
SELECT row_id, coalesce(age, median(age) OVER ()) AS age, coalesce(sibsp, median(sibsp) OVER ()) AS sibsp,
       coalesce(parch, median(parch) OVER ()) AS parch, coalesce(fare, median(fare) OVER ()) AS fare
FROM raw
"""

OUTLIER_COUNTS = f"""
WITH {_CLEAN},
fences AS (
    SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM measures GROUP BY column_name
)
SELECT column_name, count(v) AS n, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (v < lower_fence OR v > upper_fence) AS outliers
FROM measures JOIN fences USING (column_name) GROUP BY ALL
"""

FARE_CENTRAL_TENDENCY = f"""
WITH {_CLEAN}
SELECT count(fare) AS n, avg(fare) AS fare_mean, median(fare) AS fare_median,
       first(fare ORDER BY copies DESC, fare) AS fare_mode,
       fare_mean > fare_median AND fare_median > fare_mode AS right_skewed
FROM (SELECT fare, count(fare) OVER (PARTITION BY fare) AS copies FROM clean)
"""

SURVIVAL_RATES = """
WITH outcomes AS (FROM passengers WHERE embarked IS NOT NULL AND survived IN (0, 1)),
members AS (
    SELECT 'both' AS grouped_by, sex || '/' || pclass AS group_label, sex, pclass, survived FROM outcomes
    UNION ALL SELECT 'sex', sex, sex, NULL, survived FROM outcomes
    UNION ALL SELECT 'pclass', pclass::VARCHAR, NULL, pclass, survived FROM outcomes
)
SELECT grouped_by, group_label, sex, pclass, count(*) AS n, sum(survived)::BIGINT AS survivors, avg(survived) AS rate
FROM members WHERE group_label IS NOT NULL GROUP BY ALL
"""

CORRELATIONS = f"""
WITH {_CLEAN}
SELECT a.column_name AS col_a, b.column_name AS col_b, count(a.v + b.v) AS n, {known("corr(a.v, b.v)")} AS r
FROM numbers a JOIN numbers b USING (row_id) GROUP BY col_a, col_b
"""

TOP_CORRELATIONS = f"""
SELECT row_number() OVER (ORDER BY abs(r) DESC, a, b) AS rnk, col_a, col_b, r
FROM (SELECT *, list_position({_NUMERIC_COLUMNS}, col_a) AS a, list_position({_NUMERIC_COLUMNS}, col_b) AS b FROM ({CORRELATIONS}))
WHERE a < b AND r IS NOT NULL QUALIFY rnk <= 5
"""

HISTOGRAM = f"""
WITH {_BINNED}
SELECT column_name, bin_no, bins.lo + bin_no * (bins.hi - bins.lo) / 30 AS bin_low,
       bins.lo + (bin_no + 1) * (bins.hi - bins.lo) / 30 AS bin_high, count(v) AS n
FROM (SELECT *, unnest(range(30)) AS bin_no FROM spans) bins LEFT JOIN binned USING (column_name, bin_no)
WHERE column_name IN ('age', 'fare') GROUP BY ALL
"""

STANDARDIZED_HISTOGRAM = f"""
WITH {_CLEAN},
scales AS (
    SELECT column_name, avg(v) AS center, if(min(v) = max(v), 1, stddev_pop(v)) AS spread FROM measures GROUP BY ALL
)
SELECT bins.*, (bin_low - center) / spread AS z_low, (bin_high - center) / spread AS z_high
FROM ({HISTOGRAM}) bins JOIN scales USING (column_name)
"""

BOX_PLOT_STATS = f"""
WITH {_CLEAN},
members AS (
    SELECT column_name, v, unnest(['all', CASE survived WHEN 0 THEN 'died' WHEN 1 THEN 'survived' END]) AS outcome
    FROM measures WHERE v IS NOT NULL
),
boxes AS (
    SELECT column_name, outcome, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM members GROUP BY column_name, outcome
)
SELECT column_name, outcome, count(*) AS n, q1, median, q3,
       least(q1, min(v) FILTER (v >= lower_fence)) AS whisker_low,
       greatest(q3, max(v) FILTER (v <= upper_fence)) AS whisker_high,
       count(*) FILTER (v < lower_fence OR v > upper_fence) AS outliers
FROM members JOIN boxes USING (column_name, outcome) GROUP BY column_name, outcome, q1, median, q3
"""

PAIR_COUNTS = f"""
WITH {_BINNED}
SELECT x.column_name AS col_x, y.column_name AS col_y, x.survived, x.bin_no AS bin_x, y.bin_no AS bin_y, count(*) AS n
FROM binned x JOIN binned y USING (row_id)
WHERE x.survived IN (0, 1) AND col_x || '/' || col_y IN ('age/fare', 'age/pclass', 'fare/pclass')
GROUP BY ALL
"""

DENSITIES = f"""
WITH {_CLEAN},
members AS (
    SELECT column_name, survived, v, count(*) OVER (PARTITION BY column_name) AS total
    FROM numbers WHERE column_name IN ('age', 'fare', 'pclass') AND survived IN (0, 1) AND v IS NOT NULL
),
curves AS (
    SELECT column_name, survived, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 3 * h AS lo, max(v) + 3 * h AS hi
    FROM members GROUP BY column_name, survived HAVING min(v) < max(v)
),
grid AS (SELECT *, lo + (hi - lo) * point_no / 199 AS x FROM (SELECT *, unnest(range(200)) AS point_no FROM curves))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM (
    SELECT column_name, survived, point_no, x,
           sum(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi())) / total) AS density
    FROM grid JOIN members USING (column_name, survived) GROUP BY ALL
)
"""

STANDARDIZATION_CHECK = f"""
WITH {_CLEAN},
scored AS (
    SELECT column_name, v, (v - avg(v) OVER w) / if(min(v) OVER w = max(v) OVER w, 1, stddev_pop(v) OVER w) AS z
    FROM measures WINDOW w AS (PARTITION BY column_name)
)
SELECT column_name, count(v) AS n, round(avg(v), 4) AS mean_before, round(stddev_samp(v), 4) AS std_before,
       abs(round(avg(z), 4)) AS mean_after, round(stddev_samp(z), 4) AS std_after
FROM scored GROUP BY column_name
"""

FINDINGS = f"""
SELECT 'rows' AS measure, 'raw' AS subject, count(*)::DOUBLE AS amount FROM passengers
UNION ALL SELECT 'rows', 'clean', count(embarked) FROM passengers
UNION ALL SELECT 'missing_pct', column_name, missing_pct FROM ({MISSING_REPORT})
UNION ALL SELECT 'outliers', column_name, outliers FROM ({OUTLIER_COUNTS})
UNION ALL SELECT unnest(['mean', 'median', 'mode']), 'fare', unnest([fare_mean, fare_median, fare_mode])
          FROM ({FARE_CENTRAL_TENDENCY})
UNION ALL SELECT 'survival_rate', group_label, rate FROM ({SURVIVAL_RATES})
UNION ALL SELECT 'correlation', col_a || '/' || col_b, r FROM ({TOP_CORRELATIONS})
"""
