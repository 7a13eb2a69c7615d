"""Tests for the operators that preprocess LLM training data."""
