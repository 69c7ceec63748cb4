"""Structured Streaming jobs that incrementally update tables as new files arrive.

Sightings can arrive decades late and late data must never be dropped, so no job uses a watermark. Each run processes
the available files and stops; the next run resumes from the checkpoint.
"""
