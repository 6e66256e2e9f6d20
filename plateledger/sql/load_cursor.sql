-- Staging cursors after every staging load completed.
SELECT 'stg_bonus_ranks' AS workflow_key, coalesce(max(id), -1) AS last_loaded_id, CAST(NULL AS TIMESTAMP) AS last_loaded_ts FROM loyalty_ranks
UNION ALL SELECT 'stg_bonus_users', coalesce(max(id), -1), NULL FROM bonus_users
UNION ALL SELECT 'stg_bonus_events', coalesce(max(id), -1), NULL FROM bonus_outbox
UNION ALL SELECT 'stg_order_restaurants', NULL, coalesce(max(update_ts), TIMESTAMP '2022-01-01 00:00:00') FROM restaurant_docs
UNION ALL SELECT 'stg_order_users', NULL, coalesce(max(update_ts), TIMESTAMP '2022-01-01 00:00:00') FROM user_docs
UNION ALL SELECT 'stg_order_orders', NULL, coalesce(max(update_ts), TIMESTAMP '2022-01-01 00:00:00') FROM order_docs
