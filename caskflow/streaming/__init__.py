"""Structured Streaming jobs."""

from caskflow.streaming.uploads import (start_sales_upload_stream, streamed_quarantine,
                                        streamed_sales)

__all__ = ["start_sales_upload_stream", "streamed_sales", "streamed_quarantine"]
