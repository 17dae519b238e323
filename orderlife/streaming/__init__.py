"""Incremental jobs: raw files arriving as a stream keep staged tables, the fact and running totals current."""
