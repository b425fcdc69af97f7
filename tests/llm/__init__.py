"""Tests for the corpus operators. All texts and conversations are synthetic."""
