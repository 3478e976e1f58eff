WITH parsed AS (
    SELECT counterparty_name, CASE WHEN regexp_full_match(trim(bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(bl_date), '%Y-%m-%d') AS DATE) END AS bl_date, CASE WHEN regexp_full_match(trim(lc_issue_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(lc_issue_date), '%Y-%m-%d') AS DATE) END AS lc_issue_date,
           coalesce(lc_number NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AS lc_available
    FROM trading WHERE counterparty_name IS NOT NULL
),
flags AS (
    SELECT counterparty_name,
           lc_available AND bl_date IS NOT NULL AS applicable,
           coalesce(bl_date IS NOT NULL AND lc_available AND date_diff('day', bl_date, lc_issue_date) >= 0, false) AS backdated
    FROM parsed
),
c AS (
    SELECT counterparty_name,
           count(*) FILTER (WHERE applicable) AS lc_bl_applicable_count,
           count(*) FILTER (WHERE backdated) AS lc_backdated_count
    FROM flags GROUP BY counterparty_name
)
SELECT counterparty_name, lc_bl_applicable_count, lc_backdated_count,
       coalesce((round_even((lc_backdated_count::DOUBLE / nullif(lc_bl_applicable_count, 0) * 100) * 10, 0) / 10 + 0.0), 0.0) AS lc_backdated_pct
FROM c ORDER BY lc_backdated_count DESC, counterparty_name
