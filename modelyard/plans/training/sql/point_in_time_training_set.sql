WITH spine AS (SELECT row_number() OVER () AS copy, * FROM observations)
SELECT spine.observation_id, spine.customer_id, spine.observed_at, spine.repurchased,
    known.observation_id AS feature_id, known.observed_at AS feature_time,
    CASE WHEN known.observation_id IS NULL THEN 'none' ELSE known.channel END AS last_channel,
    known.basket_value AS last_basket_value, known.repurchased AS last_repurchased
FROM spine
LEFT JOIN (SELECT DISTINCT * FROM observations) known
    ON known.customer_id = spine.customer_id AND known.observed_at + INTERVAL 168 HOUR <= spine.observed_at
QUALIFY row_number() OVER (PARTITION BY copy ORDER BY known.observed_at DESC, known.observation_id DESC) = 1
