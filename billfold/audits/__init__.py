"""Data quality audits: issuer reconciliation, arithmetic checks and extraction history."""
