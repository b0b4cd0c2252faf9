"""Structured Streaming jobs: the folder watcher and the outcome-stream marker."""

from seqdock.streaming.marks import mark_batch, stream_mark_processed
from seqdock.streaming.watch import batch_run_id, folder_stream, handle_batch, register_batch, watch_folder

__all__ = ["batch_run_id", "folder_stream", "handle_batch", "mark_batch", "register_batch", "stream_mark_processed", "watch_folder"]
