-- Every posting of the latest date ranked by its newest posting date (nulls last), then uuid.
WITH latest AS (
  SELECT * FROM posting_snapshots WHERE crawl_date = (SELECT max(crawl_date) FROM posting_snapshots)
),
k AS (SELECT uuid, max(metadata.newPostingDate) AS sort_key FROM latest GROUP BY uuid)
SELECT uuid, row_number() OVER (ORDER BY sort_key DESC NULLS LAST, uuid ASC) AS rank, sort_key
FROM k
