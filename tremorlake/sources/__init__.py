"""Readers and writers: feed pages, topic messages, exports, the catalog and results."""
