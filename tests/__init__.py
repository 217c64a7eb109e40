"""Tests for the loadcrest library."""
