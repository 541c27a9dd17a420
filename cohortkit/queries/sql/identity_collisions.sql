-- uses: shared_national_ids
SELECT owners AS customer_ids, count(*) AS national_ids FROM shared_national_ids GROUP BY owners
