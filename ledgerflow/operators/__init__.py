"""DataFrame-to-DataFrame operators over position logs, cells, messages,
extracts and date ranges."""
