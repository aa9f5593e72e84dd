"""Streaming job that builds the modelling table from incoming loans."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loantide.operators.loans import filter_finished_loans, with_features
from loantide.operators.modelling import modelling_table
from loantide.streaming import progress


@dataclass(frozen=True)
class ModellingTableJob:
    """Enriches finished loans with a precomputed `context` and appends them to the modelling table.

    The job is stateless. Spark's file sink logs the files committed by each micro-batch, so
    replaying a batch does not produce duplicates.
    """

    output: str
    context: DataFrame

    def start(
        self, loans: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over raw loan rows."""
        enriched_loans = modelling_table(
            with_features(filter_finished_loans(loans)), self.context
        )
        writer = enriched_loans.writeStream.format("parquet").option(
            "path", self._table_path
        )
        return progress.start(loans.sparkSession, writer, self.output, trigger_interval)

    def modelling_table(self) -> DataFrame:
        """Read the output of all committed micro-batches."""
        return self.context.sparkSession.read.parquet(self._table_path)

    @property
    def _table_path(self) -> str:
        return f"{self.output}/modelling_table"
