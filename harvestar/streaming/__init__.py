"""Structured Streaming versions of the load jobs.

Each job reads its input table as a stream of files and applies every micro-batch with an
effect that can be repeated: a batch writes into a folder or table version named by its
batch number, so a batch that Spark replays after a restart from the checkpoint replaces
its own earlier output instead of adding to it. The final tables equal those of the batch
jobs over the whole input, whatever the grouping of rows into micro-batches.
"""

from harvestar.streaming.arrival_monitor import stream_oil_arrival_monitor
from harvestar.streaming.county_facts import stream_county_facts
from harvestar.streaming.daily_prices import stream_daily_price_upsert
from harvestar.streaming.state_totals import stream_state_totals_load

__all__ = [
    "stream_county_facts",
    "stream_daily_price_upsert",
    "stream_oil_arrival_monitor",
    "stream_state_totals_load",
]
