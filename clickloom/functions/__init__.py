"""Native column expressions shared by the batch and streaming jobs."""
