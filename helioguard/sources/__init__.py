"""Readers and writers: tables, CSV files and lines, Kafka topics."""
