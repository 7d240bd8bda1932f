"""Structured Streaming jobs that maintain tables from feed responses, changes and GPS points.

Changes and GPS points can arrive days late and must not be dropped, so these jobs use no
watermark. Instead, each micro-batch updates the stored tables and can retract earlier results.
"""
