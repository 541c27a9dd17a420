-- uses: conversion_label, accounts
SELECT customer_id, reference_date, target
FROM conversion_label JOIN accounts USING (customer_id)
WHERE registered_at <= reference_date AND first_virtual_at <= reference_date
