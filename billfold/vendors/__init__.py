"""Vendor master data: entity resolution across names and addresses, and address history."""
