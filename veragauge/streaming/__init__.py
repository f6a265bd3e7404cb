"""Streaming queries that update stored tables as files arrive.

None of them sets a watermark, because rows can arrive days late and must not be dropped. Every
micro-batch write is idempotent, so arrival order, batch sizes and restarts do not affect the
result. With ``every=None`` a query processes the available data and stops; with a trigger interval
such as ``"1 minute"`` it keeps running.
"""
