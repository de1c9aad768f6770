-- Latest postings, one row per distinct listed category that is in the category list.
WITH latest AS (
  SELECT * FROM posting_snapshots WHERE crawl_date = (SELECT max(crawl_date) FROM posting_snapshots)
)
SELECT DISTINCT p.uuid, p.category, c.category_index
FROM (SELECT uuid, unnest(categories).category AS category FROM latest) p
JOIN category_list c ON c.category = p.category
