"""Ready-made analyses, one module per subject.  Each analysis is a function of
DataFrames; each ``run_*`` function reads the Parquet tables it needs from a folder
and returns the analysis result."""
