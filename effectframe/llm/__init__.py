"""Text preprocessing for language model training: label, filter, deduplicate, redact, format, pack and shard."""
