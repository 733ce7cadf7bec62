-- The sample workspace's default lookup, with its stored spine query and view written out.
SELECT s.*, f.* EXCLUDE (customer_id), visit_count, largest_basket
FROM (SELECT DISTINCT observation_id, customer_id, observed_at, repurchased AS label
      FROM observations WHERE repurchased IS NOT NULL) s
LEFT JOIN customer_features f USING (customer_id)
LEFT JOIN (SELECT customer_id, count(DISTINCT observation_id) AS visit_count, max(basket_value) AS largest_basket
           FROM observations GROUP BY ALL) USING (customer_id)
