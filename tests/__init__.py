"""Tests for the scorelake library."""
