"""Cleaning, warehousing and analysis of an online shop's orders on Apache Spark."""

from orderloom.model import Shop

__all__ = ["Shop"]
