"""Sketches over recorded arrival events (``seq, ts, user_id``), also used by the streaming jobs."""
