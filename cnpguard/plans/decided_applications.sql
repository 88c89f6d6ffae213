-- Decided full business-creation cases with their application's shopper.
WITH da AS (
  SELECT c.case_id, c.application_id, c.decision_status, a.shopper_id, a.org_id, a.first_txn_ts
  FROM (SELECT * FROM application_cases WHERE snap_date = (SELECT max(snap_date) FROM application_cases)
        AND decision_status IS NOT NULL AND decision_status <> 'PENDING' AND intent = 'CREATE_BUSINESS' AND level = 'FULL') c
  LEFT JOIN (SELECT substr(prefixed_id, 9) AS application_id, shopper_id, org_id, first_txn_ts, created_ts FROM applications
        WHERE snap_date = (SELECT max(snap_date) FROM applications) AND intent = 'CREATE_BUSINESS') a
  USING (application_id)
  QUALIFY row_number() OVER (PARTITION BY c.case_id ORDER BY a.created_ts DESC NULLS LAST, a.shopper_id ASC NULLS LAST) = 1
)
SELECT * FROM da
