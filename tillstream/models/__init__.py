"""Models fitted to the cleaned invoice lines."""
