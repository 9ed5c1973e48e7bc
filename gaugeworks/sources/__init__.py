"""Readers and writers for files, text formats, Avro payloads, databases and catalog tables."""
