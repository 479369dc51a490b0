"""Structured Streaming jobs that resume from checkpoints without data loss or double counting."""
