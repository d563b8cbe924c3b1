"""Tests for paysieve."""
