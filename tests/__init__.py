"""Test suite for sleetmart."""
