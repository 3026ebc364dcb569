"""Carrel: Spark reporting, circulation, audit, ML and streaming jobs for a lending library."""

from carrel.session import build_session
from carrel.sources.library import Library

__all__ = ["Library", "build_session"]
