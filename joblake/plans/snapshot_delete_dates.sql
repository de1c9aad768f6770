-- The next snapshot date on which a posting is absent, for each (crawl_date, uuid).
WITH pairs AS (SELECT DISTINCT crawl_date, uuid FROM posting_snapshots),
dates AS (
  SELECT crawl_date, lead(crawl_date) OVER (ORDER BY crawl_date) AS next_date
  FROM (SELECT DISTINCT crawl_date FROM posting_snapshots)
)
SELECT p.crawl_date, p.uuid,
       CASE WHEN d.next_date IS NOT NULL AND n.uuid IS NULL THEN d.next_date END AS delete_date
FROM pairs p
JOIN dates d USING (crawl_date)
LEFT JOIN pairs n ON n.uuid = p.uuid AND n.crawl_date = d.next_date
