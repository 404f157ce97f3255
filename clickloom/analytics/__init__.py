"""Reports over a table of typed events (`schemas.EVENTS`)."""
