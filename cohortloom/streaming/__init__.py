"""Structured Streaming jobs that update tables as deliveries arrive and resume from their checkpoints.

No job uses a watermark, because rows can arrive years late and must still be processed. State is therefore
kept on disk.
"""
