"""Tests for the LLM training data operators. All texts, pages and URLs are synthetic."""
