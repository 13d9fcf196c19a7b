"""Writers for exports, request outboxes and incrementally loaded batch tables."""
