-- The snapshot history without salaries and hiring employers of postings that ask, on any date, to hide them.
WITH asks AS (
  SELECT uuid, bool_or(metadata.isHideSalary) AS salary, bool_or(metadata.isHideHiringEmployerName) AS employer
  FROM posting_snapshots GROUP BY uuid
)
SELECT s.crawl_date, s.uuid, s.title, s.postedCompany.name AS posted_company,
       CASE WHEN NOT coalesce(a.employer, false) THEN s.hiringCompany.uen END AS hiring_uen,
       CASE WHEN NOT coalesce(a.employer, false) THEN s.hiringCompany.name END AS hiring_company,
       CASE WHEN NOT coalesce(a.salary, false) THEN s.salary.minimum END AS salary_minimum,
       CASE WHEN NOT coalesce(a.salary, false) THEN s.salary.maximum END AS salary_maximum
FROM posting_snapshots s JOIN asks a USING (uuid)
