"""Tests for the corpus operators. All texts, chat turns and pages are synthetic."""
