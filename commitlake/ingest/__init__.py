"""Transform raw input into warehouse rows: pagination, record validation and merge rules. Performs no writes."""
