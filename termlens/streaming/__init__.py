"""Streaming jobs that incrementally update stored tables to match the results of a batch run.

Events can reach the portal weeks late and must still be counted, so no job uses a watermark.
Long-lived state is kept in stored tables, and each micro-batch writes only its changes.
"""
