"""Input tables: declared schemas, readers and validated ingestion."""

from costsplit.sources.readers import Inputs, read_allocation_inputs, read_input, read_optional_input, table_path

__all__ = ["Inputs", "read_allocation_inputs", "read_input", "read_optional_input", "table_path"]
