-- Appearances whose title or salary differ from the posting's previous appearance.
WITH w AS (
  SELECT crawl_date, uuid, title, salary.minimum AS smin, salary.maximum AS smax
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY crawl_date, uuid
      ORDER BY metadata.updatedAt DESC NULLS LAST,
               metadata.totalNumberJobApplication DESC NULLS LAST,
               title ASC NULLS LAST) AS rn
    FROM posting_snapshots)
  WHERE rn = 1
),
l AS (
  SELECT *, lag(crawl_date) OVER (PARTITION BY uuid ORDER BY crawl_date) AS prev_crawl_date,
         lag(title) OVER (PARTITION BY uuid ORDER BY crawl_date) AS pt,
         lag(smin) OVER (PARTITION BY uuid ORDER BY crawl_date) AS pmin,
         lag(smax) OVER (PARTITION BY uuid ORDER BY crawl_date) AS pmax
  FROM w
)
SELECT uuid, crawl_date, prev_crawl_date,
       title IS DISTINCT FROM pt AS title_changed,
       (smin IS DISTINCT FROM pmin) OR (smax IS DISTINCT FROM pmax) AS salary_changed
FROM l
WHERE prev_crawl_date IS NOT NULL
  AND (title IS DISTINCT FROM pt OR smin IS DISTINCT FROM pmin OR smax IS DISTINCT FROM pmax)
