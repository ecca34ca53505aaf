"""Structured Streaming jobs over the order, courier and purchase feeds.

Every job keeps its progress in a checkpoint under the shared storage root,
so a stopped job resumes where it left off.  Outputs written by
``foreachBatch`` carry the micro-batch id; Spark replays a batch with the
same id and the same input after a failure, so readers drop repeated
(batch, key) rows and replays never double count.
"""
