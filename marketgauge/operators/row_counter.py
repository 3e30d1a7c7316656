"""Count rows with a Spark observation to avoid a separate scan."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Count the rows matching ``condition`` during the first action on ``self.rows``."""

    def __init__(self, rows: DataFrame, condition: Column | bool = True) -> None:
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, F.count_if(F.lit(condition)).alias("rows")
        )

    def total(self) -> int:
        """Return the observed row count, blocking until the first action completes.

        Rows observed before a shuffle may be counted twice if their task is retried.
        """
        try:
            return self._observation.get.get("rows", 0)
        except Py4JJavaError:
            # Spark prunes empty subplans, in which case no metric is reported.
            return 0
