"""Data quality audits for event delivery, message payloads and users."""
