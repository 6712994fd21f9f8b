"""Data quality checks for payloads, landed records, stored tables and the run log."""
