"""Streaming loads. None uses a watermark, since rows can arrive days late and event times can be decades off.

Each function takes a streaming DataFrame and returns the started query. Checkpoints are kept in the
store, so calling the function again resumes where the query stopped. `every` is the trigger interval,
such as '1 minute'; without it, the query processes all available data and stops.
"""
