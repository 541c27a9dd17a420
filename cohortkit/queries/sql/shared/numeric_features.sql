-- The seven numeric features of every model row, in long form.
-- uses: lookback_features, profile_features, numeric_slots
FROM numeric_slots
JOIN (SELECT customer_id, reference_date, population, unnest(range(7))::INT AS slot,
             unnest([tx_count, total_amount, active_days, avg_amount, recency_days, age,
                     tenure_days]) AS x
      FROM lookback_features JOIN profile_features USING (customer_id, reference_date, population))
    USING (slot)
