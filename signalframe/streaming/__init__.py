"""Structured Streaming versions of the load and summary jobs.

Each job takes streaming DataFrames and a store, and returns a writer on which the caller sets a trigger and calls
`start`. No job uses a watermark, because files can arrive months late and must still be processed. Jobs keep their
state in the store's tables rather than in Spark's state store, so that data erasure covers it too.
"""
