-- uses: numeric_features, numeric_preprocessing, filled_text_features, categorical_encoding
SELECT customer_id, reference_date, slot, population, feature AS input_name,
       (coalesce(x, fill_value) - center) / scale AS input_value
FROM numeric_features JOIN numeric_preprocessing USING (feature, slot)
UNION ALL
SELECT customer_id, reference_date, slot, population, feature || '_' || category, 1
FROM filled_text_features JOIN categorical_encoding USING (feature, category)
