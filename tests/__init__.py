"""Tests for the modelyard library."""
