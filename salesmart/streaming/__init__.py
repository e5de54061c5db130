"""Landing-feed processing: incremental deduplication, event-time windows, late lines and micro-batch loads."""
