"""Micro-batch jobs over the film message stream.

``landing``   append decoded messages to the collection, or route them by topic;
``upserts``   keep the collection current by film id, with its change events;
``live``      keep every report and chart current;
``runner``    starting a job to completion or continuously.
"""
