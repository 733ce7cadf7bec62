WITH visits AS (SELECT DISTINCT * FROM observations)
SELECT own.observation_id, own.customer_id, own.observed_at,
    count(*) FILTER (past.observed_at >= own.observed_at - INTERVAL 7 DAY) AS visits_7days,
    count(past.observation_id) AS visits_30days,
    sum(past.basket_value) FILTER (isfinite(past.basket_value)) AS basket_sum_30days,
    max(past.basket_value) FILTER (isfinite(past.basket_value)) AS largest_basket_30days
FROM visits own
LEFT JOIN visits past
    ON past.customer_id = own.customer_id
    AND past.observed_at >= own.observed_at - INTERVAL 30 DAY AND past.observed_at < own.observed_at
GROUP BY own.observation_id, own.customer_id, own.observed_at
