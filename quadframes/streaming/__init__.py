"""Structured Streaming jobs whose results are independent of arrival order and batch boundaries.

Data can arrive arbitrarily late, so no rows are dropped by a watermark. Each stream stores its
checkpoint and tables under one output location and resumes from there on restart.
"""
