-- Current postings: the winning copy of each posting's latest date with first and last sighting.
WITH w AS (
  SELECT *, row_number() OVER (
    PARTITION BY uuid
    ORDER BY crawl_date DESC,
             metadata.updatedAt DESC NULLS LAST,
             metadata.totalNumberJobApplication DESC NULLS LAST,
             title ASC NULLS LAST) AS rn,
    min(crawl_date) OVER (PARTITION BY uuid) AS first_seen
  FROM posting_snapshots
)
SELECT uuid, title, metadata.totalNumberJobApplication AS applications, first_seen,
       crawl_date AS last_seen,
       crawl_date = (SELECT max(crawl_date) FROM posting_snapshots) AS is_open
FROM w WHERE rn = 1
