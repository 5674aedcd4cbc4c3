"""Import, validate and publish television schedules with Spark."""

__version__ = "0.1.0"
