"""DataFrame -> DataFrame transforms. None of them reads or writes storage;
they run unchanged on batch tables and on streaming micro-batches."""
