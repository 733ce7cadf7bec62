-- Rows, nulls and distinct values of each customer feature that holds single values.
SELECT unnest(['customer_id', 'membership_tier', 'age', 'page_views_count_30days', 'home_area', 'account_note']),
       count(*),
       count(*) - unnest([count(customer_id), count(membership_tier), count(age), count(page_views_count_30days),
                          count(home_area), count(account_note)]),
       unnest([count(DISTINCT customer_id), count(DISTINCT membership_tier), count(DISTINCT age),
               count(DISTINCT page_views_count_30days), count(DISTINCT home_area), count(DISTINCT account_note)])
FROM customer_features
