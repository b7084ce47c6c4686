"""Tests for the starcast package."""
