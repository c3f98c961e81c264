"""Structured Streaming jobs over files that arrive in an input directory.

Each job takes a streaming DataFrame and returns a :class:`~earshot.streaming.sinks.Stream`, which
can run indefinitely (``start``) or process the available data and stop (``drain``). Progress and
state are checkpointed alongside the output tables; keep or delete checkpoints and tables together.
"""
