"""DuckDB reference SQL for the crawl queries that need no HTML parsing."""

FAILED_PAGES = """
SELECT url, fetch_id, http_status, if(http_status >= 400, 'http_error', 'no_response') AS error
FROM (
    FROM catalog_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
WHERE http_status >= 400 OR http_status IS NULL OR body IS NULL
"""
