"""Tests for the billfold package."""
