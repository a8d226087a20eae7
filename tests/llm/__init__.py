"""Tests for the corpus operators. All texts, personal data and conversations are synthetic."""
