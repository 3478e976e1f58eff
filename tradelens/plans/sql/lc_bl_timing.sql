WITH parsed AS (
    SELECT shipment_id, CASE WHEN regexp_full_match(trim(bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(bl_date), '%Y-%m-%d') AS DATE) END AS bl_date, CASE WHEN regexp_full_match(trim(lc_issue_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(lc_issue_date), '%Y-%m-%d') AS DATE) END AS lc_issue_date,
           coalesce(lc_number NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AS lc_available
    FROM trading
),
lagged AS (
    SELECT *, CAST(date_diff('day', bl_date, lc_issue_date) AS INTEGER) AS lc_bl_lag_days FROM parsed
)
SELECT shipment_id, bl_date, lc_issue_date, lc_bl_lag_days,
       coalesce(bl_date IS NOT NULL AND lc_available AND lc_bl_lag_days >= 0, false) AS lc_backdated_vs_bl
FROM lagged
