"""Table operators: each maps DataFrames to a DataFrame and composes with
``DataFrame.transform``.

- ``clean``: projections, filters, NULL handling, deduplication, sampling
- ``relate``: joins, pair finding, group filters
- ``stats``: aggregates, quantiles, distinct counts, profiles, histograms
- ``reshape``: quantile bins, one-hot columns, pivots, unpivot, transpose
- ``rank``: group statistics on rows, best row per group, sorts, top-k, slices, unions
"""
