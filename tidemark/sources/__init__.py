"""Data sources and sinks: tables, exports, the outbox, a SQL warehouse and the lookup service."""
