SELECT national_id, count(DISTINCT customer_id) AS owners
FROM bronze_customers WHERE national_id IS NOT NULL GROUP BY national_id HAVING owners > 1
