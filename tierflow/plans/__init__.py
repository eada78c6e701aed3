"""Jobs: whole loads and reports that read tables by folder and return DataFrames."""
