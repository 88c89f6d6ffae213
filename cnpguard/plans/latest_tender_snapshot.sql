-- Tender rows at the newest snapshot of their region (null region is its own group).
SELECT t.* FROM tenders t JOIN (SELECT region, max(snap_date) AS top FROM tenders GROUP BY region) m
  ON t.region IS NOT DISTINCT FROM m.region AND t.snap_date = m.top
