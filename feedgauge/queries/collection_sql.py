"""DuckDB reference SQL for the ``collection`` queries that need no HTML parsing."""

DISTINCT_AUTHORS = """
SELECT author_link, count(DISTINCT (batch, row_pos)) AS n_posts, max(captured_at) AS last_seen_at,
       (SELECT max(captured_at) FROM profile_pages p WHERE p.author_link = r.author_link)
           AS last_profile_at
FROM raw_posts r WHERE author_link <> 'N/A' GROUP BY author_link"""
