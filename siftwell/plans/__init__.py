"""End-to-end pipelines that combine operators with domain-specific rules, from input to persisted output."""
