"""Training-data operators: each takes and returns DataFrames and scales with
the corpus.  Every module holds one operator and the job that runs it over a
folder of tables."""
