"""DuckDB reference SQL for the catalog queries."""

from siftwell.queries.shared_sql import known, strip_whitespace

_PRICE_TEXT = strip_whitespace("replace(replace(price, '£', ''), 'Â', '')")

_PARSED = rf"""
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(price_text AS DOUBLE))
             THEN try_cast(price_text AS DOUBLE) END AS parsed_price,
        list_position(['One', 'Two', 'Three', 'Four', 'Five'], star_rating)::BIGINT AS parsed_rating,
        coalesce(contains(lower(availability), 'in stock'), false) AS in_stock
    FROM (SELECT *, {_PRICE_TEXT} AS price_text FROM raw_books)
)"""

_CLEANED = f"""{_PARSED},
cleaned AS (
    SELECT row_id, title, category,
        coalesce(parsed_price, median(parsed_price) OVER ()) AS price_gbp,
        round_even(price_gbp * 105.5 * 100, 0) / 100 AS price_inr,
        round_even(coalesce(parsed_rating, median(parsed_rating) OVER ()), 0)::BIGINT AS rating,
        in_stock
    FROM parsed
)"""

_RANKING_ORDER = (
    f"rating DESC NULLS LAST, {known('price_inr')} DESC NULLS LAST, book_id"
)

SNAPSHOT_ROWS = """
SELECT row_id, nullif(title, '') AS title, nullif(price, '') AS price, nullif(star_rating, '') AS star_rating,
       nullif(availability, '') AS availability, nullif(category, '') AS category
FROM raw_books
"""

PARSED_FIELDS = f"""
WITH {_PARSED}
SELECT row_id, parsed_price AS price_gbp, parsed_rating AS rating, in_stock FROM parsed
"""

CLEAN_RECORDS = f"WITH {_CLEANED} SELECT * FROM cleaned"

CLEANING_REPORT = f"""
WITH {_CLEANED},
cells AS (
    SELECT unnest(['title', 'price', 'star_rating', 'availability', 'category']) AS field_name,
           unnest([p.title, p.price, p.star_rating, p.availability, p.category]) AS raw_value,
           unnest([NULL, p.parsed_price, p.parsed_rating, NULL, NULL]) AS number,
           unnest([c.title IS NULL, c.price_gbp IS NULL, c.rating IS NULL, c.in_stock IS NULL,
                   c.category IS NULL]) AS still_missing
    FROM parsed p JOIN cleaned c USING (row_id)
)
SELECT field_name, count(*) AS total_rows, count(*) - count(raw_value) AS raw_missing,
       if(count(number) > 0, count(*) - count(number), 0) AS imputed, median(number) AS fill_value,
       count(*) FILTER (still_missing) AS clean_missing
FROM cells GROUP BY field_name
"""

REPRICED_BOOKS = f"""
SELECT DISTINCT book_id, price_gbp, round_even({known("price_gbp")} * 105.5 * 100, 0) / 100 AS new_price_inr
FROM books
"""

CATEGORY_DIMENSION = """
SELECT row_number() OVER (ORDER BY category) AS category_id, category AS category_name
FROM raw_books GROUP BY category
"""

KEYED_RECORDS = "SELECT row_id, category_id, title FROM raw_books JOIN categories ON category = category_name"

LOADED_BOOKS = f"""
WITH {_CLEANED}
SELECT row_number() OVER (ORDER BY row_id) AS book_id, title, price_gbp, price_inr, rating, in_stock,
       dense_rank() OVER (ORDER BY category) AS category_id, category AS category_name
FROM cleaned WHERE title IS NOT NULL AND price_gbp IS NOT NULL AND rating IS NOT NULL
"""

CONSTRAINT_VIOLATIONS = f"""
SELECT 'books' AS table_name,
       unnest(['book_id', 'title', 'price_gbp', 'price_inr', 'rating', 'in_stock', 'category_id']) AS column_name,
       'not_null' AS check_name,
       count(*) - unnest([count(book_id), count(title), count({known("price_gbp")}), count({known("price_inr")}),
                          count(rating), count(in_stock), count(category_id)]) AS violations
FROM books
UNION ALL SELECT 'categories', 'category_id', 'not_null', count(*) - count(category_id) FROM categories
UNION ALL SELECT 'categories', 'category_name', 'not_null', count(*) - count(category_name) FROM categories
UNION ALL SELECT 'books', 'book_id', 'unique', count(book_id) - count(DISTINCT book_id) FROM books
UNION ALL SELECT 'categories', 'category_id', 'unique', count(category_id) - count(DISTINCT category_id)
          FROM categories
UNION ALL SELECT 'categories', 'category_name', 'unique', count(category_name) - count(DISTINCT category_name)
          FROM categories
UNION ALL SELECT 'books', 'category_id', 'foreign_key', count(category_id)
          FROM books ANTI JOIN categories USING (category_id)
"""

ALL_BOOKS = "SELECT * FROM books"

CATEGORY_COUNTS = """
SELECT false AS is_total, category, count(*) AS records FROM raw_books GROUP BY category
UNION ALL SELECT true, NULL, count(*) FROM raw_books
"""

RUN_DIFFERENCES = """
WITH pairs AS (
    SELECT run_no AS earlier_run, lead(run_no) OVER (ORDER BY run_no) AS later_run
    FROM raw_books GROUP BY run_no QUALIFY later_run IS NOT NULL
),
sides AS (
    SELECT earlier_run, later_run, category, row_id, run_no = earlier_run AS is_earlier,
           to_json([title, price, star_rating, availability])::VARCHAR AS record
    FROM raw_books JOIN pairs ON run_no IN (earlier_run, later_run)
),
copies AS (
    SELECT earlier_run, later_run, category, record,
           count(*) FILTER (is_earlier) AS a, count(*) FILTER (NOT is_earlier) AS b
    FROM sides GROUP BY ALL
),
sequences AS (
    SELECT earlier_run, later_run, category,
           list(record ORDER BY row_id) FILTER (is_earlier)
               IS NOT DISTINCT FROM list(record ORDER BY row_id) FILTER (NOT is_earlier) AS same_order
    FROM sides GROUP BY earlier_run, later_run, category
)
SELECT earlier_run, later_run, category, sum(least(a, b))::BIGINT AS in_both,
       sum(greatest(a - b, 0))::BIGINT AS only_earlier, sum(greatest(b - a, 0))::BIGINT AS only_later,
       bool_and(a = b) AS same_rows, same_order
FROM copies JOIN sequences USING (earlier_run, later_run, category)
GROUP BY earlier_run, later_run, category, same_order
"""

BOOKS_IN_STOCK = f"SELECT book_id, title, price_inr FROM books WHERE in_stock AND {known('price_inr')} > 300"

MOST_EXPENSIVE_BOOKS = f"""
SELECT row_number() OVER (ORDER BY {known("price_inr")} DESC NULLS LAST, book_id) AS rnk, book_id, title, price_inr
FROM books QUALIFY rnk <= 10
"""

DISTINCT_CATEGORIES = """
SELECT row_number() OVER (ORDER BY category_name NULLS LAST) AS rnk, category_name
FROM categories GROUP BY category_name
"""

WELL_RATED_MIDPRICE_BOOKS = """
SELECT book_id, title, rating, price_inr FROM books WHERE rating IN (4, 5) AND price_inr BETWEEN 500 AND 2000
"""

RANKED_BOOKS = f"""
SELECT category_id, category_name, row_number() OVER (PARTITION BY category_id ORDER BY {_RANKING_ORDER}) AS rnk,
       book_id, title, rating, price_inr
FROM books JOIN categories USING (category_id)
"""

TOP_BOOKS = f"{RANKED_BOOKS} QUALIFY rnk <= 10"

SORTED_BOOKS = f"""
SELECT row_number() OVER (ORDER BY {_RANKING_ORDER}) AS row_pos, book_id, title, rating, price_inr FROM books
"""

STANDARD_REPORTS = f"""
SELECT 'q5' AS report, rnk, category_name, title, rating, price_inr FROM ({TOP_BOOKS})
UNION ALL BY NAME SELECT 'q1' AS report, title, price_inr FROM ({BOOKS_IN_STOCK})
UNION ALL BY NAME SELECT 'q2' AS report, rnk, title, price_inr FROM ({MOST_EXPENSIVE_BOOKS})
UNION ALL BY NAME SELECT 'q3' AS report, rnk, category_name FROM ({DISTINCT_CATEGORIES})
UNION ALL BY NAME SELECT 'q4' AS report, title, rating, price_inr FROM ({WELL_RATED_MIDPRICE_BOOKS})
"""

RANKING_AGREEMENT = f"""
SELECT count(*) AS in_both, 0::BIGINT AS only_left, 0::BIGINT AS only_right,
       true AS same_rows, true AS same_types, true AS matches
FROM ({TOP_BOOKS})
"""
