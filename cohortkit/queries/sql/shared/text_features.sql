-- The city and the channel of every model row, in long form.
-- uses: profile_features
SELECT customer_id, reference_date, population, feature, category
FROM profile_features UNPIVOT INCLUDE NULLS (category FOR feature IN (city, acquisition_channel))
