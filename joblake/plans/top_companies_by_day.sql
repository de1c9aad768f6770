-- The ten posting companies with the most distinct postings on each snapshot date.
SELECT crawl_date, CAST(rank AS INTEGER) AS rank, uen, postings
FROM (
  SELECT crawl_date, uen, postings,
         row_number() OVER (PARTITION BY crawl_date ORDER BY postings DESC, uen ASC) AS rank
  FROM (
    SELECT crawl_date, postedCompany.uen AS uen, count(DISTINCT uuid) AS postings
    FROM posting_snapshots
    WHERE postedCompany.uen IS NOT NULL
    GROUP BY crawl_date, postedCompany.uen))
WHERE rank <= 10
