"""Tests for the hourtide library."""
