-- The staged loyalty accounts after all runs.
SELECT id, order_user_id FROM bonus_users
