-- Distinct postings per listed category on the latest snapshot date, zeros included.
WITH latest AS (
  SELECT * FROM posting_snapshots WHERE crawl_date = (SELECT max(crawl_date) FROM posting_snapshots)
),
pairs AS (
  SELECT DISTINCT uuid, unnest(categories).category AS category FROM latest
)
SELECT c.category, c.category_index, count(p.uuid) AS total
FROM category_list c LEFT JOIN pairs p ON p.category = c.category
GROUP BY c.category, c.category_index
