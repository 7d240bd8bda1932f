"""Dispatch reporting and weighbridge analytics on Apache Spark."""

from tarebook.session import build_session
from tarebook.settings import ReportRun

__all__ = ["ReportRun", "build_session"]
