-- Winning copy per (crawl_date, uuid): latest updatedAt, then most applications, then smallest title.
SELECT crawl_date, uuid, metadata.updatedAt AS updated_at,
       metadata.totalNumberJobApplication AS applications, title
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY crawl_date, uuid
    ORDER BY metadata.updatedAt DESC NULLS LAST,
             metadata.totalNumberJobApplication DESC NULLS LAST,
             title ASC NULLS LAST) AS rn
  FROM posting_snapshots)
WHERE rn = 1
