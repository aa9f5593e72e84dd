"""Structured Streaming jobs that incrementally update news tone and the modelling table.

Each job stores its tables and checkpoint in one output directory. Restarting with that directory
resumes from the checkpoint without losing or duplicating input. The jobs use no watermarks,
because late data must always be included.
"""
