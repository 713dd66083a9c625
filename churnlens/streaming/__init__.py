"""Structured Streaming and incremental jobs over the payment log.

Sinks are append-only change logs: every micro-batch (or daily merge) appends the
new values of the keys it touched, tagged with its batch id, and the current table
is the latest row per key. A retried batch appends identical rows again, so results
are exactly once when read, and no job ever deletes earlier output.
"""
