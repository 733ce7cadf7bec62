-- The customers on at least 0.5% of the observations that have one.
SELECT customer_id, count(*) AS estimated_rows, customer_id IN (SELECT customer_id FROM customer_features) AS key_found
FROM observations WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) * 200 >= (SELECT count(customer_id) FROM observations)
