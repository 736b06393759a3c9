"""Streaming jobs that update tables as files arrive.

The jobs accept arbitrarily late data, so they set no watermark, and their results do not depend on arrival order.
"""
