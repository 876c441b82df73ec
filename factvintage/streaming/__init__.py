"""Structured Streaming jobs over incoming documents and the live fact feed.

Filings can arrive years late, so no job sets a watermark and late data is never dropped.
"""
