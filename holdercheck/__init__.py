"""Verify at scale that customers hold the utility accounts that contact lists say they hold."""

__version__ = "0.1.0"
