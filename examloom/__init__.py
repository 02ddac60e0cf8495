"""Match health profiles against medical guidelines and keep every user's check-up package up to date."""

from examloom.session import build_session
from examloom.settings import Settings, load_settings

__all__ = ["Settings", "build_session", "load_settings"]
