-- Order writes whose status is exactly CLOSED or CANCELLED.
SELECT _id, final_status, update_ts, date FROM order_docs WHERE final_status IN ('CLOSED', 'CANCELLED')
