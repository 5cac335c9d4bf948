"""Structured Streaming jobs that incrementally update tables, staged files and exports.

Each job processes all available input in micro-batches and then stops. On restart it resumes from
its checkpoint. No job uses a watermark, so late data is never dropped, and the final result does
not depend on arrival order, batch sizes or restarts.
"""
