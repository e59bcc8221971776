"""Tests for the quadtrail library."""
