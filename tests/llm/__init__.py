"""Tests for the corpus operators. All texts, credentials and benchmark items are synthetic."""
