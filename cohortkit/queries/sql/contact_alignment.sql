-- uses: nearest_prior_contact, pilot_contacts
WITH counts AS (
    SELECT count(*) AS holders, count(*) AS physical_customers_with_issue_date,
           count(*) FILTER (customer_id IN (
               SELECT customer_id FROM pilot_contacts WHERE contacted_at IS NOT NULL))
               AS campaign_overlap,
           count(days_before_issue) AS prior_campaign_contact,
           count(*) FILTER (days_before_issue <= 30) AS contact_within_30_days,
           count(*) FILTER (days_before_issue <= 60) AS contact_within_60_days,
           count(*) FILTER (days_before_issue <= 90) AS contact_within_90_days
    FROM nearest_prior_contact
)
SELECT metric, customers, customers / nullif(holders, 0) AS share
FROM counts UNPIVOT (customers FOR metric IN (COLUMNS(* EXCLUDE holders)))
