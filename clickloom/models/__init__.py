"""Models trained on a table of typed events (`schemas.EVENTS`)."""
