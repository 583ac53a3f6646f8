-- uses: current_headers, reconcile_with_metadata
-- The rows of learn_extraction_confidence, without the learned columns.
SELECT invoice_number, finding IS NULL AS is_right
FROM current_headers LEFT JOIN reconcile_with_metadata USING (invoice_number)
WHERE extracted_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
