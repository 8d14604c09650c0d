"""Structured Streaming jobs. Each one resumes from its checkpoint without duplicating output."""
