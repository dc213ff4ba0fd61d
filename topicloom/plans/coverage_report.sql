-- Articles by source, topic and month with all subtotals, by eight separate counts (DuckDB dialect).
-- Reads a view "articles" (source, topic, month).
SELECT 'source+topic+month' AS level, source, topic, month, count(*) AS n, count(DISTINCT source) AS n_sources FROM articles GROUP BY ALL
UNION ALL SELECT 'source+topic', source, topic, NULL, count(*), count(DISTINCT source) FROM articles GROUP BY ALL
UNION ALL SELECT 'source+month', source, NULL, month, count(*), count(DISTINCT source) FROM articles GROUP BY ALL
UNION ALL SELECT 'topic+month', NULL, topic, month, count(*), count(DISTINCT source) FROM articles GROUP BY ALL
UNION ALL SELECT 'source', source, NULL, NULL, count(*), count(DISTINCT source) FROM articles GROUP BY ALL
UNION ALL SELECT 'topic', NULL, topic, NULL, count(*), count(DISTINCT source) FROM articles GROUP BY ALL
UNION ALL SELECT 'month', NULL, NULL, month, count(*), count(DISTINCT source) FROM articles GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), count(DISTINCT source) FROM articles
