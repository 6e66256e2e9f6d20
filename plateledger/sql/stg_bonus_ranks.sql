-- The staged loyalty ranks after all runs.
SELECT id, name, bonus_percent, min_payment_threshold FROM loyalty_ranks
