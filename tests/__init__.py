"""Tests for the starhouse library."""
