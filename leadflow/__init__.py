"""Turn scraped reactions to social posts into sales leads, on Spark."""

__version__ = "0.2.0"
