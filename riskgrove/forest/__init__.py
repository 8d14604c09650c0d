"""Random forest training, persistence, scoring and inspection."""
