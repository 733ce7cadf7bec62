WITH visits AS (
    SELECT customer_id, count(*) AS visit_count, max(observed_at) AS last_visit,
        max(basket_value) FILTER (isfinite(basket_value)) AS largest_basket
    FROM (SELECT DISTINCT * FROM observations)
    WHERE customer_id IS NOT NULL AND observed_at < TIMESTAMP '2025-06-01'
    GROUP BY customer_id
)
SELECT customer_id, stored.customer_id IS NOT NULL AS has_stored_features,
    membership_tier, age, page_views_count_30days, home_area, interests, account_note,
    coalesce(visit_count, 0) AS visit_count, last_visit, largest_basket
FROM customer_features AS stored FULL JOIN visits USING (customer_id)
