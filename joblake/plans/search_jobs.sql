-- First page (100) of latest postings matching keywords "senior data" and two categories, newest first.
WITH latest AS (
  SELECT * FROM posting_snapshots WHERE crawl_date = (SELECT max(crawl_date) FROM posting_snapshots)
),
m AS (
  SELECT uuid, metadata.newPostingDate AS npd,
         (SELECT bool_and(
             contains(lower(coalesce(title, '')), t)
             OR contains(lower(coalesce(postedCompany.name, '')), t)
             OR coalesce(list_bool_or(list_transform(skills, lambda s: contains(lower(s.skill), t))), false))
          FROM unnest(['senior', 'data']) AS u(t)) AS kw,
         coalesce(list_has_any(list_transform(categories, lambda c: c.category),
                               ['Data / Operations', 'Records / Systems']), false) AS cat
  FROM latest
),
u AS (
  SELECT uuid, bool_or(kw) AS kw_any, bool_or(kw AND cat) AS both_any,
         max(CASE WHEN kw AND cat THEN npd END) AS new_posting_date
  FROM m GROUP BY uuid
),
r AS (
  SELECT uuid, new_posting_date,
         row_number() OVER (ORDER BY new_posting_date DESC NULLS LAST, uuid ASC) AS rank
  FROM u WHERE both_any
)
SELECT CAST(rank AS INTEGER) AS rank, uuid, new_posting_date,
       (SELECT count(*) FROM u WHERE both_any) AS total,
       (SELECT count(*) FROM u WHERE kw_any) AS count_without_filters
FROM r WHERE rank <= 100
