"""Structured Streaming jobs. Each is checkpointed and safe to restart at any time.

No job sets a watermark, because events can arrive weeks late and must still count towards
their event date.
"""
