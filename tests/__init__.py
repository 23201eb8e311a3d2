"""Tests for the tableferry library."""
