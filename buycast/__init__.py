"""Next-day purchase prediction from e-commerce behaviour logs, built on Spark."""

from buycast.settings import CrawlerRule, DayRange, Settings

__all__ = ["CrawlerRule", "DayRange", "Settings"]
