"""Data sources: input tables, the delivery inbox, the message topic and static tables."""
