"""Tests for the corpus operators. All texts, pages and personal data in these tests are synthetic."""
