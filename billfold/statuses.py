"""Status values and defaults used in the stored tables."""

# Document extraction statuses and their confidence scores.
SUCCESS = "SUCCESS"
PARTIAL = "PARTIAL"
FAILED = "FAILED"
EXTRACTED_CONFIDENCE = 0.95
FAILED_CONFIDENCE = 0.0

# Data quality labels for the invoice fact table.
CLEAN = "Clean"
HAS_ISSUES = "Has Issues"

# Used when an invoice does not specify a currency.
DEFAULT_CURRENCY = "USD"
