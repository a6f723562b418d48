"""Audits of the records that loads and models reject, skip or would process incorrectly."""
