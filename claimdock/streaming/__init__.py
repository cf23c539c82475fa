"""Incremental jobs: each call processes the data that arrived since the previous call, then returns.

None of them uses a watermark, because late-arriving data must never be dropped.
"""
