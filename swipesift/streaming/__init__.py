"""Streaming jobs for the live feed. They use no watermark, so late data is never dropped."""
