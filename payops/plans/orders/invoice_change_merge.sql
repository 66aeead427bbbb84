-- The stored invoices after the merge.
-- uses: current_invoices
SELECT * FROM current_invoices
