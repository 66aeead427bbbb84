-- The listed statuses of both order types.
SELECT 'payin' AS order_type, id AS status_id, system_name AS status FROM invoice_status_list
UNION ALL
SELECT 'payout', id, system_name FROM withdraw_status_list
