-- uses: physical_cards
SELECT *, activated_so_far / nullif(issued, 0) AS activated_share
FROM (SELECT day,
             (SELECT count(*) FROM physical_cards WHERE delay = day) AS activations,
             (SELECT count(*) FROM physical_cards WHERE delay BETWEEN 0 AND day)
                 AS activated_so_far,
             (SELECT count(issued_at) FROM physical_cards) AS issued
      FROM range(61) AS days(day))
