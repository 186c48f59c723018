"""Tests for the corpus operators. All texts, addresses and PII in these tests are synthetic."""
