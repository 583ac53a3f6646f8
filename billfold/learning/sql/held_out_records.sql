-- The rows of learn_issue_risk, without the learned columns.
SELECT invoice_number, has_issue FROM invoice_metadata WHERE invoice_date >= '2025-10-01'
