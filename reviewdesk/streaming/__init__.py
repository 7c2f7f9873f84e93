"""Live tables maintained by Structured Streaming.

Rows can arrive weeks late and must still be processed, so no job uses a watermark. State is
stored in RocksDB or in Parquet tables on shared storage, never on the executor heap.
"""

from reviewdesk.streaming.runner import StreamSettings, read_live_table, read_queue_head

__all__ = ["StreamSettings", "read_live_table", "read_queue_head"]
