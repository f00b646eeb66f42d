"""Sources and sinks: feed readers and the storage layers of a run."""
