"""Generic, dataset-independent operators that take and return DataFrames."""
