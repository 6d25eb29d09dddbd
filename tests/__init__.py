"""Tests for the sales warehouse."""
