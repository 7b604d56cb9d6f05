"""The staging rules on a stream of arriving export rows (Structured Streaming).

Sources are file streams of raw rows with the fixed 50-column text schema.
Sinks are exactly-once by construction: every micro-batch is written under its
own ``batch_id=N`` folder with overwrite, so a batch replayed after a restart
replaces its own output and nothing else, and the streaming checkpoint
(in the session's shared checkpoint folder) records which batches are done.

* ``cleanse_stream``     valid cleansed rows and quarantined raw rows.
* ``aggregate_stream``   keyed running aggregates (daily revenue, customer
  activity) kept in streaming state; each batch emits only updated keys and the
  current result is the latest emitted row per key.
* ``late_rows_stream``   rows dated far before the latest date seen earlier in
  the stream, with the running maximum carried from batch to batch.
* ``load_warehouse_stream``  the six dimensions and the sales fact, extended by
  every batch; each batch publishes all of its tables at once.
"""
