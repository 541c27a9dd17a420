-- uses: feed_completeness, silver_transactions
WITH months AS (
    SELECT (year_month || '-01')::DATE AS first_day,
           (first_day + INTERVAL 1 MONTH)::DATE AS snapshot, is_thin
    FROM feed_completeness
), reach AS (
    SELECT min(occurred_at)::DATE AS begins, max(occurred_at)::DATE AS ends FROM silver_transactions
), judged AS (
    SELECT *, thin_months = 0 AND history_days >= 60 AND unseen_days = 0 AS is_trusted
    FROM (SELECT snapshot,
                 (SELECT count(*) FROM months e
                  WHERE e.is_thin AND e.first_day < m.snapshot AND e.snapshot > m.snapshot - 60)
                     AS thin_months,
                 (snapshot - (SELECT begins FROM reach))::INT AS history_days,
                 greatest(snapshot - 1 - (SELECT ends FROM reach), 0)::INT AS unseen_days
          FROM months m)
)
SELECT *, snapshot IN (SELECT snapshot FROM judged WHERE is_trusted ORDER BY 1 DESC LIMIT 1)
              AS is_recommended
FROM judged
