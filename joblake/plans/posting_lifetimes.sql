-- First and last sighting, dates seen, and whether a snapshot date in between misses the posting.
WITH pairs AS (SELECT DISTINCT crawl_date, uuid FROM posting_snapshots),
dates AS (
  SELECT crawl_date, row_number() OVER (ORDER BY crawl_date) AS idx
  FROM (SELECT DISTINCT crawl_date FROM posting_snapshots)
)
SELECT uuid, min(crawl_date) AS first_seen, max(crawl_date) AS last_seen,
       CAST(count(*) AS INTEGER) AS dates_seen,
       max(idx) - min(idx) + 1 > count(*) AS gapped
FROM pairs JOIN dates USING (crawl_date)
GROUP BY uuid
