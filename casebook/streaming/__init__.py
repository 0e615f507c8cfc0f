"""The registry's request jobs over logs read as streams.

Every job reads its log as a file stream, keeps one row per request id with
streaming deduplication (its state is kept in the checkpoint, so a copy that
arrives late is still recognised), and hands each micro-batch to the same
batch operators the nightly jobs use.  Each micro-batch is written to its own
folder of the output table, named by batch id and overwritten when a batch
is replayed after a failure, so a restart from the checkpoint neither loses
nor repeats a request.
"""
