"""Streaming jobs that keep tables up to date as export files arrive.

These streams use no watermarks, because exports can arrive weeks late and must still be processed. Each job stores its
checkpoint next to its table, so restarting it on the same folder resumes where it left off.
"""
