"""Structured Streaming: live demand and gap views, validation and the incremental merge.

Raw times are parsed and range-filtered before any watermark is declared, so a single bad or
far-future time can never advance the watermark and make good rows look late.
"""
