"""The streaming job, and tables that are incrementally updated from a stream.

Except for the job itself, the `start_` functions take an already decoded stream, so they work
with any source and field layout.
"""
