-- uses: accounts, physical_cards
WITH anchors AS (
    SELECT 'training' AS population, issued_at AS anchor, registered_at, first_virtual_at,
           bool_or(delay < 0) AS early, bool_or(delay > 30) AS late
    FROM physical_cards JOIN accounts USING (customer_id)
    WHERE card_group = 'physical_and_virtual' AND issued_at IS NOT NULL
    GROUP BY customer_id, issued_at, registered_at, first_virtual_at
    UNION ALL
    SELECT 'candidate', TIMESTAMP '2026-05-01', registered_at, first_virtual_at, false, false
    FROM accounts WHERE card_group = 'virtual_only'
), counts AS (
    SELECT population,
           count(anchor) FILTER (registered_at > anchor) AS signup_after_anchor,
           count(anchor) FILTER (first_virtual_at IS NULL) AS virtual_issue_missing,
           count(anchor) FILTER (first_virtual_at > anchor) AS virtual_after_anchor,
           count(anchor) FILTER (first_virtual_at = anchor) AS virtual_at_anchor,
           count(anchor) FILTER (early) AS activation_before_issue,
           count(anchor) FILTER (late) AS activation_after_window
    FROM unnest(['training', 'candidate']) AS p(population) LEFT JOIN anchors USING (population)
    GROUP BY population
)
FROM counts UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE population)))
