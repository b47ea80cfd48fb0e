"""Tests for the corpus operators. All texts, including insults and personal data, are synthetic."""
