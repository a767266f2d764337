"""Data quality audits of what the batch loads and real-time rules silently drop, modify or accept."""
