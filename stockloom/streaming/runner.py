"""Start streaming queries and await their termination.

Every streaming job takes a trigger interval, ``every``. If it is None, the job processes all
available data and exits, which suits scheduled runs. With an interval such as ``"5 minutes"``, it
runs until stopped. Both modes checkpoint to the warehouse and resume from there on restart.
"""

from collections.abc import Mapping

from pyspark.sql.streaming import DataStreamWriter

from stockloom.sources.warehouse import Warehouse


def run_streams(
    warehouse: Warehouse, writers: Mapping[str, DataStreamWriter], every: str | None
) -> None:
    """Run the named streams until they terminate. If one fails, stop the rest and raise its error."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpoint = warehouse.stream_checkpoint(name)
            active_queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint)
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
