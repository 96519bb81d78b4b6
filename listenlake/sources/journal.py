"""Track completed steps so that a restarted job can skip them."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from listenlake.sources.storage import Location


class Journal:
    """A folder with one small marker file per completed step."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __contains__(self, step: str) -> bool:
        return self._marker(step).exists()

    def record(self, step: str, details: str = "") -> None:
        """Mark ``step`` as completed. Call this only after the step's output has been written."""
        self._marker(step).write_text(details)

    def details(self, step: str) -> str:
        """Return the details recorded for a completed step."""
        return self._marker(step).read_text()

    def steps(self) -> list[str]:
        """Return all completed steps, sorted by name."""
        return sorted(map(unquote, Location(self._spark, self._folder).children()))

    def _marker(self, step: str) -> Location:
        return Location(self._spark, f"{self._folder}/{quote(step, safe='')}")
