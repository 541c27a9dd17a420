-- uses: physical_cards
SELECT *, activated / nullif(issued, 0) AS activation_rate
FROM (SELECT strftime(issued_at, '%Y-%m') AS issue_month, count(*) AS issued,
             count(activated_at) AS activated
      FROM physical_cards WHERE issued_at IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT 'All', count(*), count(activated_at) FROM physical_cards)
