"""Readers for the shop's data, and atomic writers that keep results intact if a job fails."""
