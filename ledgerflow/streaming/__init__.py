"""Structured Streaming: broker-record sources and the account-message
pipeline that feeds the position table and the serving snapshot."""
