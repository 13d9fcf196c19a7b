"""Spark jobs for programmes that talk to people through scripted text-message flows."""

__version__ = "0.1.0"
