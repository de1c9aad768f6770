-- Live postings per snapshot date and how many were added, removed or kept since the previous date.
WITH pairs AS (SELECT DISTINCT crawl_date, uuid FROM posting_snapshots),
dates AS (
  SELECT crawl_date, lag(crawl_date) OVER (ORDER BY crawl_date) AS prev_date
  FROM (SELECT DISTINCT crawl_date FROM posting_snapshots)
),
per AS (
  SELECT d.crawl_date, d.prev_date,
         count(*) AS live,
         count(q.uuid) AS kept
  FROM pairs p JOIN dates d USING (crawl_date)
  LEFT JOIN pairs q ON q.uuid = p.uuid AND q.crawl_date = d.prev_date
  GROUP BY d.crawl_date, d.prev_date
)
SELECT a.crawl_date, a.live, a.live - a.kept AS added,
       coalesce(b.live - a.kept, 0) AS removed, a.kept
FROM per a LEFT JOIN per b ON b.crawl_date = a.prev_date
