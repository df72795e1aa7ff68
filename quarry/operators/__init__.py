"""DataFrame -> DataFrame building blocks.

``quantiles`` exact and approximate quantiles; ``latest`` one row per key; ``cleaning`` null
profiles, copy flags, modes, capping; ``profiling`` histograms, describe, box statistics,
crosstabs, density, correlations; ``ordering`` positions and top-k; ``fill`` forward fill;
``joins`` size-checked broadcasts; ``documents`` nested-document predicates and edits;
``vectors`` vector statistics, maps and matrix products; ``knn`` exact blocked neighbours;
``metrics`` model evaluation; ``features`` splits, scaling, expansions; ``relational``
column, row and set helpers; ``apply`` vectorised user functions.
"""
