"""Reference SQL for loading download reports."""

LOAD_DOWNLOAD_STATS = """
WITH outcomes AS (
    SELECT date_trunc('month', last_access_date)::DATE AS month_start, daily_downloads,
           CASE WHEN daily_downloads < 0 THEN 'negative'
                WHEN doc_id IS NOT NULL AND doc_id NOT IN (SELECT doc_id FROM archive_document)
                THEN 'unknown_document'
                WHEN row_number() OVER (PARTITION BY stat_id) > 1 THEN 'repeat' ELSE 'loaded' END AS outcome
    FROM archive_stats
)
SELECT month_start, outcome, count(*) AS num_rows, coalesce(sum(daily_downloads), 0)::BIGINT AS downloads
FROM outcomes GROUP BY ALL"""
