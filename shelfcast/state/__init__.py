"""Persistent tables that jobs update incrementally across runs.

A derived table's version is the input version it reflects. Catching up applies the changes between
that version and the input's latest, so the next run completes any run that failed partway through.
"""
