-- The streamed day status equals the batch status.
{bar_load_status}
