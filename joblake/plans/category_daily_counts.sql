-- Distinct postings per snapshot date and listed category text.
SELECT crawl_date, category, count(DISTINCT uuid) AS postings
FROM (SELECT crawl_date, uuid, unnest(categories).category AS category FROM posting_snapshots)
WHERE category IS NOT NULL
GROUP BY crawl_date, category
