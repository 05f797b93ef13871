"""Structured Streaming versions of the jobs, for sources that deliver rows in real time.

Sources publish corrections for old months, and late-arriving rows must still be counted. No
watermark can be set, so Spark's state store would grow unbounded and only duplicate the result.
Each job therefore uses its result table as its state, and a micro-batch reads only the months it
affects.
"""
