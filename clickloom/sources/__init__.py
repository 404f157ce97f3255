"""Readers and writers for log files, list files, Kafka, and the jobs' Parquet tables."""
