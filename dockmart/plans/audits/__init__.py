"""Audits of source data quality and of rows missed by change windows and high-water marks."""
