"""Tests for the corpus operators. All texts, personal data and insults are synthetic."""
